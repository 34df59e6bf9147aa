"""Warehouse jobs: current rows, delivery merges, stored tables and the full build.

Merges are written as one "latest row per key" window over the current
table and the deliveries together: each delivered row carries its ordering
values (received time, file, line), and the greatest wins.  That is the
set-based form of applying deliveries one by one, and it runs as a single
shuffle on the key, whatever the number of files.  Of the facts, only rows
whose id occurs again take part in it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.operators.joins import broadcast_if_small
from starledger.operators.latest import latest_of_repeated, latest_per_key
from starledger.plans import model, quality, reports
from starledger.sources import customer_json, delivery_csv, writers
from starledger.schema import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS


def current_transactions(facts: DataFrame) -> DataFrame:
    """One row per transaction_id: the most recently loaded version (exact repeats collapse)."""
    return latest_per_key(facts, "transaction_id", ["loaded_at"])


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id: the first whole row by name, segment, city and country, NULL last.

    Joined to the facts it never multiplies a sale.
    """
    order = [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS if c != "customer_id"]
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))
    return customers.select(*CUSTOMER_COLUMNS, first.alias("__n")).where("__n = 1").drop("__n")


def _merge(
    current: DataFrame,
    delivered: DataFrame,
    key: str,
    columns: list[str],
    order: list[str],
    current_order: dict[str, str] | None = None,
    latest: Callable[..., DataFrame] = latest_per_key,
) -> DataFrame:
    """Current rows rank below every delivery; deliveries rank by ``order``.

    ``current_order`` maps an ordering column to the current table's own
    column, so that among current rows the newest wins too (otherwise any
    current row may stand for its key).  One window does the whole merge.
    """
    current_order = current_order or {}

    def cur_value(o: str) -> Column:
        typ = delivered.schema[o].dataType
        return (F.col(current_order[o]) if o in current_order else F.lit(None)).cast(typ).alias(f"__o_{o}")

    cur = current.select(*columns, F.lit(0).alias("__src"), *[cur_value(o) for o in order])
    dlv = delivered.select(*columns, F.lit(1).alias("__src"), *[F.col(o).alias(f"__o_{o}") for o in order])
    return latest(cur.unionByName(dlv), key, ["__src", *[f"__o_{o}" for o in order]]).select(*columns)


def delivered_transactions(lines: DataFrame, skip_resent: bool = True, checked: DataFrame | None = None) -> DataFrame:
    """Valid delivered transaction rows dated by their file: loaded_at = received_at, source_file = file name.

    With ``skip_resent`` a file that re-sends an earlier file's exact content
    is not applied again, so a re-send cannot undo a later correction.
    ``checked`` may pass the lines already parsed by ``check_lines`` (for
    example read back from a stored quarantine split) to avoid parsing twice.
    """
    if checked is None:
        checked = delivery_csv.check_lines(lines, delivery_csv.TRANSACTION_FIELDS)
    checked = checked.where("valid")
    if skip_resent:
        checked = checked.join(broadcast_if_small(delivery_csv.resent_files(lines)), "file_name", "left_anti")
    return checked.select(
        *[f.name for f in delivery_csv.TRANSACTION_FIELDS],
        F.col("file_name").alias("source_file"),
        F.col("received_at").alias("loaded_at"),
        "file_name",
        "line_no",
    )


def merge_transaction_deliveries(facts: DataFrame, lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Upsert delivered transactions into the current facts by transaction id, latest delivery winning.

    The start is each id's most recently loaded fact row; any delivered row
    replaces it, later deliveries (received_at, file_name, line_no) winning.
    Facts that no delivery and no other fact row has the id of are not shuffled.
    """
    delivered, order = delivered_transactions(lines, checked=checked), ["loaded_at", "file_name", "line_no"]
    return _merge(facts, delivered, "transaction_id", FACT_COLUMNS, order, {"loaded_at": "loaded_at"}, latest_of_repeated)


def upsert_customer_deliveries(customers: DataFrame, files: DataFrame) -> DataFrame:
    """Merge JSON customer deliveries into the customer dimension, the latest element winning."""
    delivered = customer_json.load_customer_elements(files)
    return _merge(customers, delivered, "customer_id", CUSTOMER_COLUMNS, ["received_at", "file_name", "element_index"])


def upsert_product_deliveries(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge CSV product deliveries into the product catalog, the latest valid line winning."""
    return merge_checked_products(products, delivery_csv.check_lines(lines, delivery_csv.PRODUCT_FIELDS).where("valid"))


def merge_checked_products(products: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """The same merge for lines that have been parsed and found valid."""
    return _merge(products, valid_lines, "product_id", PRODUCT_COLUMNS, ["received_at", "file_name", "line_no"])


# ---- stored tables -----------------------------------------------------------


def reload_fact_table(facts: DataFrame, target: str) -> DataFrame:
    """Create or fully replace the stored fact table; returns it read back."""
    return writers.replace_table(facts.select(*FACT_COLUMNS), target)


def optimize_fact_layout(facts: DataFrame, target: str) -> DataFrame:
    """Rewrite the facts partitioned by sale_year and sorted by sale_date, transaction_id."""
    laid = facts.withColumn("sale_year", F.year("sale_date"))
    out = writers.optimize_layout(laid, target, "sale_year", ["sale_date", "transaction_id"])
    return out.select(*FACT_COLUMNS, "sale_year")


def facts_between(stored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of a table laid out by ``optimize_fact_layout`` with ``first <= sale_date <= last``.

    The range is also stated in years, so only the matching folders are read.
    """
    years = F.col("sale_year").between(first.year, last.year)
    return stored.where(years & F.col("sale_date").between(F.lit(first), F.lit(last)))


def dealt_by_year(facts: DataFrame) -> DataFrame:
    """The facts dealt to tasks by sale year, for a wide table that is about to be stored.

    Adaptive execution sizes the tasks: a year folder gets a bounded number of
    files instead of one per input task, and a hot year is split.  Facts take a
    third of the room of wide rows, so they are dealt before the joins.
    """
    return facts.withColumn("__year", F.year("sale_date")).hint("rebalance", "__year").select(*facts.columns)


def extract_layout(wide: DataFrame) -> DataFrame:
    """The wide table in the order in which an extract stores it.

    Rows are date-sorted within files, so date filters inside a year skip row groups.
    """
    return wide.sortWithinPartitions("SaleYear", "SaleDate")


def refresh_sales_extract(wide: DataFrame, root: str) -> DataFrame:
    """Snapshot the wide table partitioned by SaleYear as a new published version; returns it read back."""
    version = writers.publish_snapshot(extract_layout(wide), root, ["SaleYear"])
    return writers.read_snapshot(wide.sparkSession, root, version, wide.schema).select(*wide.columns)


def extract_between(spark: SparkSession, root: str, schema: StructType, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the extract published under ``root`` with ``first <= SaleDate <= last``.

    The range is also stated in years, so only their folders are read.
    """
    stored = writers.read_snapshot(spark, root, schema=schema)
    years = F.col("SaleYear").between(first.year, last.year)
    return stored.where(years & F.col("SaleDate").between(F.lit(first), F.lit(last)))


def years_loaded_since(facts: DataFrame, since: dt.datetime) -> list[int]:
    """Sale years that received rows loaded at or after ``since``.

    The result is bounded by the calendar (one value per sale year), so it is
    collected and turned into sale-date range filters that reach the scan.
    """
    rows = facts.where(F.col("loaded_at") >= F.lit(since)).select(F.year("sale_date").alias("y")).distinct().collect()
    return sorted(r["y"] for r in rows if r["y"] is not None)


def _year_filter(years: list[int], date_col: str) -> Column:
    ranges = [
        (F.col(date_col) >= F.lit(dt.date(y, 1, 1))) & (F.col(date_col) < F.lit(dt.date(y + 1, 1, 1))) for y in years
    ]
    return reduce(lambda a, b: a | b, ranges) if ranges else F.lit(False)


def incremental_extract_refresh(
    facts: DataFrame, products: DataFrame, customers: DataFrame, target: str, since: dt.datetime
) -> list[int]:
    """Rebuild only the SaleYear partitions of the extract at ``target`` that got rows loaded since ``since``.

    Returns the rebuilt years.  Other partitions' files are not touched, and
    readers see all rebuilt years change at once.
    """
    years = years_loaded_since(facts, since)
    if years:
        changed = facts.where(_year_filter(years, "sale_date"))
        wide = model.sales_enriched(dealt_by_year(changed), products, customers)
        writers.publish_partitions(extract_layout(wide), target, "SaleYear")
    return years


def build_initial_extract(
    facts: DataFrame, products: DataFrame, customers: DataFrame, target: str, before: dt.datetime
) -> None:
    """An extract over the fact rows loaded before ``before``, stored by SaleYear."""
    early = facts.where(F.col("loaded_at") < F.lit(before))
    wide = model.sales_enriched(dealt_by_year(early), products, customers)
    writers.publish_partitions(extract_layout(wide), target, "SaleYear")


def table_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Column statistics (rows, NULLs, exact distinct values, max string length) of each table."""
    return reduce(DataFrame.unionByName, [quality.column_statistics(df, name) for name, df in tables.items()])


# ---- the full build ----------------------------------------------------------


def build_warehouse(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Load the three star tables from one landing area and report per table.

    ``landing`` holds ``transactions/`` and ``products/`` (CSV deliveries) and
    ``customers/`` (JSON deliveries).  Each target table under ``target`` is
    replaced on every run by publishing a new version, but only when its keys
    are unique; rejected lines and elements go to ``target/<table>_quarantine``.
    Returns table_name, rows_read, rows_loaded, rows_rejected, duplicate_keys, result.
    """
    tx_lines = delivery_csv.read_delivery_files(spark, f"{landing}/transactions")
    pr_lines = delivery_csv.read_delivery_files(spark, f"{landing}/products")
    cu_files = customer_json.read_json_files(spark, f"{landing}/customers")

    tx_checked = delivery_csv.check_lines(tx_lines, delivery_csv.TRANSACTION_FIELDS)
    pr_checked = delivery_csv.check_lines(pr_lines, delivery_csv.PRODUCT_FIELDS)
    cu_shredded = customer_json.shred_customers(cu_files)

    staged = {
        "sales_transactions": (tx_checked, "transaction_id", delivery_csv.TRANSACTION_FIELDS),
        "product_master": (pr_checked, "product_id", delivery_csv.PRODUCT_FIELDS),
    }
    reports_out = []
    for name, (checked, key, rules) in staged.items():
        stage = f"{target}/stage/{name}"
        checked.write.mode("overwrite").parquet(stage)
        checked = spark.read.parquet(stage)
        loaded = delivery_csv.valid_rows(checked, rules)
        writers.replace_table(delivery_csv.quarantine_rows(checked), f"{target}/{name}_quarantine")
        reports_out.append(_publish_checked(spark, name, checked.count(), loaded, key, target))

    stage = f"{target}/stage/customer_demographics"
    cu_shredded.write.mode("overwrite").parquet(stage)
    shredded = spark.read.parquet(stage)
    loaded = shredded.where(customer_json._usable_key()).select(*CUSTOMER_COLUMNS, "file_name", "element_index")
    writers.replace_table(customer_json.rejected_elements(shredded, cu_files), f"{target}/customer_demographics_quarantine")
    reports_out.append(_publish_checked(spark, "customer_demographics", shredded.count(), loaded, "customer_id", target))
    schema = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, duplicate_keys bigint, result string"
    return spark.createDataFrame(reports_out, schema)


def _publish_checked(spark: SparkSession, name: str, rows_read: int, loaded: DataFrame, key: str, target: str):
    counts = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.when(F.col("n") > 1, 1)).alias("dups")
    ).first()
    rows_loaded, dups = int(counts["rows"]), int(counts["dups"])
    result = "PASS" if dups == 0 else "FAIL"
    if result == "PASS":
        writers.publish_snapshot(loaded, f"{target}/{name}")
    return (name, rows_read, rows_loaded, rows_read - rows_loaded, dups, result)


# ---- the post-load checklist -------------------------------------------------

REPORT_SCHEMA = "section string, item string, value string, expected string, result string"


def validation_report(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    expected_counts: dict[str, int] | None = None,
    expected_range: str = quality.DEFAULT_EXPECTED_RANGE,
    quarter_band: tuple[int, int] = quality.DEFAULT_QUARTER_BAND,
) -> DataFrame:
    """The whole post-load checklist gathered into one long table.

    Pass the figures of the load being checked: rows by table name, first and
    last sale date as ``2020-01-01 to 2025-12-31``, and the fewest and most rows
    that a quarter may have.

    Sections: counts, date range, quarters, domains, orphans, grand total,
    regions and top ten; each row carries the measured value, what was
    expected where the check has an expectation, and PASS, FAIL or INFO.
    """
    s = F.col

    counts = quality.row_counts(
        {"transaction_facts": facts, "product_catalog": products, "customer_profiles": customers}, expected_counts
    ).select(
        F.lit("counts").alias("section"),
        s("TableName").alias("item"),
        s("RowCount").cast("string").alias("value"),
        s("Expected").alias("expected"),
        F.when(F.concat(F.lit("Expected: "), s("RowCount").cast("string")) == s("Expected"), "PASS")
        .otherwise("FAIL")
        .alias("result"),
    )
    dates = quality.date_range_check(facts, expected_range).select(
        F.lit("date range").alias("section"),
        F.lit("sale_date").alias("item"),
        F.concat_ws(" to ", s("EarliestDate").cast("string"), s("LatestDate").cast("string")).alias("value"),
        s("Expected").alias("expected"),
        F.when(
            F.concat(F.lit("Expected: "), F.concat_ws(" to ", s("EarliestDate").cast("string"), s("LatestDate").cast("string")))
            == s("Expected"),
            "PASS",
        )
        .otherwise("FAIL")
        .alias("result"),
    )
    quarters = quality.quarter_distribution(facts, *quarter_band).select(
        F.lit("quarters").alias("section"),
        F.concat(s("SaleYear").cast("string"), F.lit(" Q"), s("SaleQuarter").cast("string")).alias("item"),
        s("Rows").cast("string").alias("value"),
        F.lit("{}-{}".format(*quarter_band)).alias("expected"),
        F.when(s("Status") == quality.QUARTER_OK, "PASS").otherwise("FAIL").alias("result"),
    )
    domains = quality.dimension_values(facts, products, customers).select(
        F.lit("domains").alias("section"),
        s("Dimension").alias("item"),
        s("Values").alias("value"),
        F.lit(None).cast("string").alias("expected"),
        F.lit("INFO").alias("result"),
    )
    orphans = quality.join_integrity(facts, products, customers).select(
        F.lit("orphans").alias("section"),
        s("Check_Name").alias("item"),
        s("Count").cast("string").alias("value"),
        F.lit("0").alias("expected"),
        F.when(s("Result") == "PASS", "PASS").otherwise("FAIL").alias("result"),
    )
    proof = quality.grand_total_proof(facts, products).select(
        F.lit("grand total").alias("section"),
        F.lit("profit summed per row vs separate sums").alias("item"),
        F.concat_ws(" vs ", s("CorrectProfit").cast("string"), s("WrongFormula_DoNotUse").cast("string")).alias("value"),
        F.lit("correct differs from wrong").alias("expected"),
        F.lit("INFO").alias("result"),
    )
    regions = reports.region_profit_report(facts, products).select(
        F.lit("regions").alias("section"),
        s("Region").alias("item"),
        F.concat_ws(" / ", s("Profit").cast("string"), s("GrossSales").cast("string"), s("MarginPct").cast("string"))
        .alias("value"),
        F.lit(None).cast("string").alias("expected"),
        F.lit("INFO").alias("result"),
    )
    top = reports.top_products(facts, products, 10).select(
        F.lit("top ten").alias("section"),
        s("ProductID").alias("item"),
        s("GrossSales").cast("string").alias("value"),
        F.lit(None).cast("string").alias("expected"),
        F.lit("INFO").alias("result"),
    )
    return reduce(DataFrame.unionByName, [counts, dates, quarters, domains, orphans, proof, regions, top])
