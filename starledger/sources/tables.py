"""Readers for the stored tables of the star schema.

Each table is one Parquet dataset ``<base>/<name>.parquet`` read with its
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.schema import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "transaction_facts")


def read_products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_catalog")


def read_customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_profiles")


def read_star(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three star-schema tables: facts, products, customers."""
    return read_facts(spark, base), read_products(spark, base), read_customers(spark, base)
