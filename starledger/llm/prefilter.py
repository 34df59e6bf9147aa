"""Thin a wide table before it is joined with a short list of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the bit table in bits: 8 MB, whatever the number of keys.
BITS = 1 << 26
# What Spark's bitmap aggregate holds in one value.
BITS_IN_MAP = 8 * 4096


def likely_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among that of ``keys``.

    No row with a listed value is lost, nulls included; some others stay, so a
    join must follow.  A bit is set for the hash of each key, and the bits are
    broadcast.  With ten million keys about one unlisted row in seven stays; with
    very many keys most do, and the join then works on nearly all rows.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    part, bit = F.floor(place / BITS_IN_MAP), place % BITS_IN_MAP
    maps = keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    held = rows.select(F.struct("*").alias("row"), part.alias("in_part"), bit.alias("bit"))
    byte = F.conv(F.hex(F.col("bits").substr((F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return held.join(F.broadcast(maps), F.col("in_part") == F.col("part")).where(is_set).select("row.*")
