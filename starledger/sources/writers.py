"""Table writers: replace, versioned snapshots, file layout, partition refresh, CSV export.

Parquet folders have no transactions, so each writer states what a reader
can observe while it runs:

* ``replace_table`` overwrites a folder in place; it refuses a target that
  the same plan reads, because the overwrite would delete its own input.
* ``publish_snapshot`` writes every refresh to a new version folder and only
  then appends that version to a small log; ``read_snapshot`` reads the
  latest logged version.  A reader therefore sees the old snapshot or the new
  one, never a half-written one, and re-publishing is always safe.
* ``publish_partitions`` does the same for single partitions: the log names the
  current version of each, so a refresh writes only the partitions it has rows
  for, and ``read_partitions`` sees all of them change at once.

Files of earlier versions stay, so a reader that has started can finish.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Facts and wide rows take about 40% less room than with Spark's default.
COMPRESSION = "zstd"


def _plain(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:").rstrip("/")


def _same_or_under(path: str, root: str) -> bool:
    p, r = _plain(path), _plain(root)
    return p == r or p.startswith(r + "/")


def reads_from(df: DataFrame, path: str) -> bool:
    """Does ``df``'s plan read any file at or under ``path``?"""
    return any(_same_or_under(f, path) for f in df.inputFiles())


def replace_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or fully replace the Parquet table at ``target`` and return it read back."""
    if reads_from(df, target):
        raise ValueError(f"refusing to overwrite {target}: the same job reads it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def optimize_layout(
    df: DataFrame,
    target: str,
    partition_by: str,
    sort_by: Sequence[str],
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Rewrite ``df`` to ``target`` with one folder per ``partition_by`` value, sorted within files.

    Rows are range-partitioned on (partition column, sort columns) so each task
    writes a contiguous slice: files hold narrow, sorted ranges whose Parquet
    min/max statistics let date, region, channel and key filters skip row
    groups, while the folder per partition value lets a date-range filter skip
    whole partitions.  A hot partition value is split across several tasks by
    the range partitioner instead of landing in one.
    """
    if reads_from(df, target):
        raise ValueError(f"refusing to overwrite {target}: the same job reads it")
    order = [partition_by, *sort_by]
    laid = df.repartitionByRange(*order).sortWithinPartitions(*order)
    laid.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy(partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _new_version() -> str:
    # Time-ordered and unique: later publishes sort after earlier ones.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_version(df: DataFrame, root: str, partition_by: Sequence[str]) -> str:
    """Write ``df`` to a new version folder under ``root``, which no reader looks at yet."""
    version = _new_version()
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/data/version={version}")
    return version


def publish_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and log it as current; returns the version."""
    if reads_from(df, root):
        raise ValueError(f"refusing to publish into {root}: the same job reads it")
    version = _write_version(df, root, partition_by)
    spark = df.sparkSession
    log = spark.createDataFrame([(version,)], "version string").withColumn("published_at", F.current_timestamp())
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest published version under ``root`` (one value read from the log)."""
    row = spark.read.parquet(f"{root}/log").agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_snapshot(
    spark: SparkSession, root: str, version: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """The snapshot ``version`` under ``root``; by default the current one.

    A snapshot without rows may hold no file to take a schema from, so a caller
    that can meet one passes its ``schema``.
    """
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/data/version={version}")


# The folder name that Spark gives to a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_partitions(df: DataFrame, root: str, column: str) -> None:
    """Make the rows of ``df`` the current content of each value of ``column`` that they hold.

    Other values keep their files.  ``column`` holds numbers or NULL, and few
    distinct ones, such as years.
    """
    version = _write_version(df, root, [column])
    written = df.sparkSession.read.schema(df.schema).parquet(f"{root}/data/version={version}")
    value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
    log = written.select(F.lit(version).alias("version"), F.concat(F.lit(f"{column}="), value).alias("folder"))
    # One file, so that all new partitions appear at once.
    log.distinct().coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_partitions(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current content of every partition published under ``root``."""
    log = spark.read.schema("version string, folder string").parquet(f"{root}/log")
    current = log.groupBy("folder").agg(F.max("version").alias("version")).collect()
    paths = [f"{root}/data/version={r['version']}/{r['folder']}" for r in current]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths)
    return stored.select(*schema.names)


# CSV export convention: header row, NULL as \N, fields with commas, quotes or
# line breaks quoted with doubled inner quotes.  A text that is itself \N, with
# any number of backslashes, is written with one more, which reading takes off.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as one CSV file set with a header row."""
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}

    def marked(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name not in texts:
            return value
        return F.when(value.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), value)).otherwise(value).alias(name)

    df.select(*map(marked, df.columns)).write.mode("overwrite").options(**CSV_OPTIONS).csv(target)


def read_exported_csv(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV file set written by ``export_csv`` back as strings."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(target)
    return rows.select(*[F.regexp_replace(f"`{c}`", r"^\\(\\+N)\z", "$1").alias(c) for c in columns])


def analyze_table(spark: SparkSession, path: str, name: str) -> None:
    """Register the Parquet folder as a table and compute its column statistics for the optimizer."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE `{name}` COMPUTE STATISTICS FOR ALL COLUMNS")
