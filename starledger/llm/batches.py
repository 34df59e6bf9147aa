"""Arrow batches of bounded size for rows that hold whole texts or blocks of vectors."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Rows sent to a Python process at once.  Spark's default of 10,000 suits short
# rows; as many texts and their tokens take hundreds of megabytes in each process.
TEXTS = 500


def bound_batches(spark: SparkSession, rows: int = TEXTS) -> None:
    """Let the session send at most ``rows`` rows at once to Python, from the next query on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
