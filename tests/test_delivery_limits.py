"""Deliveries of unusual size or form, and stored tables without rows.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starledger.plans import warehouse
from starledger.schema import TABLES
from starledger.sources import delivery_csv, writers
from starledger.sources.tables import read_facts

LINES = "file_name string, received_at timestamp, line_no int, line string"
NOW = dt.datetime(2024, 5, 1)


def checked(spark, regions: list[str]):
    rows = [("f", NOW, i + 2, f"{i},P1,C1,2024-01-02,1,2.50,{region},Online") for i, region in enumerate(regions)]
    return delivery_csv.check_lines(spark.createDataFrame(rows, LINES), delivery_csv.TRANSACTION_FIELDS).orderBy("line_no").collect()


def test_long_quoted_text_breaks_only_its_rule(spark):
    long, doubled, inner = checked(spark, ['"' + "x" * 100_000 + '"', '"' + '""' * 50_000 + '"', 'Asia "East, South"'])
    assert long["violations"] == doubled["violations"] == ["region"]
    assert inner["valid"] and inner["region"] == 'Asia "East, South"'


def test_exported_text_keeps_its_spaces(spark, tmp_path):
    rows = [("C1", " japan ", None), ("C2", "", "a,b")]
    writers.export_csv(spark.createDataFrame(rows, "id string, country string, city string"), f"{tmp_path}/csv")
    assert sorted(map(tuple, writers.read_exported_csv(spark, f"{tmp_path}/csv", ["id", "country", "city"]).collect())) == rows


def test_date_range_reads_only_its_years(spark, sf0001, tmp_path):
    stored = warehouse.optimize_fact_layout(read_facts(spark, sf0001), f"{tmp_path}/facts")
    part = warehouse.facts_between(stored, dt.date(2023, 3, 1), dt.date(2023, 9, 30))
    expected = read_facts(spark, sf0001).where("sale_date between '2023-03-01' and '2023-09-30'").count()
    assert part.count() == expected > 0
    assert part.select(F.input_file_name().alias("f")).distinct().where("f not like '%sale_year=2023%'").isEmpty()
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def test_stored_tables_without_rows(spark, tmp_path):
    empty = spark.createDataFrame([], TABLES["transaction_facts"])
    assert warehouse.optimize_fact_layout(empty, f"{tmp_path}/layout").count() == 0
    assert warehouse.reload_fact_table(empty, f"{tmp_path}/facts").count() == 0
    wide = empty.withColumn("SaleYear", F.year("sale_date")).withColumn("SaleDate", F.col("sale_date"))
    assert warehouse.refresh_sales_extract(wide, f"{tmp_path}/extract").count() == 0


def test_one_row_for_each_customer(spark):
    rows = [("C1", "Ada", "Regular", None, "UK"), ("C1", "Ada", "New", "Leeds", "UK"), ("C2", None, None, None, None)]
    customers = spark.createDataFrame([*rows, rows[2]], TABLES["customer_profiles"])
    assert sorted(map(tuple, warehouse.current_customers(customers).collect())) == [rows[1], rows[2]]
