"""Releases: several tables that readers see change together.

Each table of a release is written to a folder of its own that no reader looks
at.  One log entry then names the folder of every table, so a reader has all
tables of one release or all of another, never new facts with old products.  A
table left out of a release keeps the folder it has.  Checks can run on what was
written, before the log entry; when one fails, the published release stays.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.session import path_exists
from starledger.sources.writers import COMPRESSION

LOG_SCHEMA = "release string, mark string, folders map<string, string>"


def latest_release(spark: SparkSession, root: str) -> dict | None:
    """``release``, ``mark`` and ``folders`` of the current release; None before the first."""
    if not path_exists(spark, f"{root}/releases"):
        return None
    # One small row for each release, of which the greatest name is the latest.
    last = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/releases").orderBy(F.desc("release")).first()
    return last.asDict() if last else None


class Release:
    """A release in the making: write its tables, check them, then publish."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        previous = latest_release(spark, root)
        self.spark, self.root = spark, root
        self.name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.folders = dict(previous["folders"]) if previous else {}

    def write(self, name: str, table: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a table that nobody sees yet, and return it read back."""
        self.folders[name] = f"data/{name}/release={self.name}"
        path = f"{self.root}/{self.folders[name]}"
        writer = table.write.mode("errorifexists").option("compression", COMPRESSION)
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return self.spark.read.schema(table.schema).parquet(path).select(*table.columns)

    def publish(self, mark: str | None = None) -> None:
        """Show all written tables at once.  ``mark`` tells later runs what the release was made from."""
        entry = self.spark.createDataFrame([(self.name, mark, self.folders)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/releases")


def read_release(spark: SparkSession, root: str, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
    """Tables of the current release, all of the same one, by name."""
    current = latest_release(spark, root)
    if current is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return {
        name: spark.read.schema(schema).parquet(f"{root}/{current['folders'][name]}").select(*schema.names)
        for name, schema in schemas.items()
    }
