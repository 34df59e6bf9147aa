"""Every job as ``f(spark, base) -> DataFrame`` over a folder of stored tables.

``base`` is a folder holding ``transaction_facts.parquet``,
``product_catalog.parquet``, ``customer_profiles.parquet`` and the raw
delivery tables.  Each function reads only the tables it needs, applies the
documented default parameters and returns a lazy DataFrame; jobs that write
tables put them under the session's shared work folder (see
``starledger.session.work_root``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.joins import orphans
from starledger.plans import approx, baskets, dashboard, forecast, history, model, quality, refresh, reports, warehouse
from starledger.session import new_work_path
from starledger.sources import customer_json, delivery_csv, writers
from starledger.sources.tables import read_customers, read_facts, read_products, read_star, read_table, table_path


def _wide(spark: SparkSession, base: str) -> DataFrame:
    return model.sales_enriched(*read_star(spark, base))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    """The wide rows for panels that show no customer attribute (no customer join)."""
    return model.sales_lines(*read_star(spark, base))


# ---- model -----------------------------------------------------------------


def sales_enriched(spark: SparkSession, base: str) -> DataFrame:
    """The 25-column wide sales table."""
    return _wide(spark, base)


def restricted_sales_view(spark: SparkSession, base: str) -> DataFrame:
    """The wide table without cost, profit and total cost."""
    return model.restricted_sales_view(_wide(spark, base))


def join_products(spark: SparkSession, base: str) -> DataFrame:
    """Facts with product attributes, unknown products kept."""
    return model.join_products(read_facts(spark, base), read_products(spark, base))


def line_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-line GrossSales, TotalCost and Profit."""
    return model.line_metrics(read_facts(spark, base), read_products(spark, base))


def date_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Calendar columns of every fact row."""
    return model.date_dimensions(read_facts(spark, base))


def dynamic_date(spark: SparkSession, base: str, granularity: str | None = "Quarter") -> DataFrame:
    """Sale dates bucketed to year, quarter or month."""
    return model.dynamic_date(read_facts(spark, base), granularity)


def orphan_products(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose product id is not in the catalog."""
    return orphans(read_facts(spark, base), read_products(spark, base), "product_id")


def orphan_customers(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose customer id is not in the customer dimension."""
    return orphans(read_facts(spark, base), read_customers(spark, base), "customer_id")


# ---- measures and dashboard ------------------------------------------------


def gross_sales(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales per region and sales channel."""
    return dashboard.gross_sales(_lines(spark, base), ["Region", "SalesChannel"])


def profit(spark: SparkSession, base: str) -> DataFrame:
    """Profit per sale year and product category, summed per line."""
    return dashboard.profit(_lines(spark, base), ["SaleYear", "ProductCategory"])


def _customer_sales(spark: SparkSession, base: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sales summed per customer row before the customer join (for customer-attribute panels)."""
    return model.customer_sales(*read_star(spark, base), keys=keys)


def profit_margin_pct(spark: SparkSession, base: str) -> DataFrame:
    """Margin percent per customer segment (ratio of sums)."""
    return dashboard.profit_margin_pct(_customer_sales(spark, base), ["CustomerSegment"])


def avg_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales per distinct transaction, per sales channel."""
    return dashboard.avg_order_value(_lines(spark, base), ["SalesChannel"])


def dashboard_filters(spark: SparkSession, base: str) -> DataFrame:
    """The wide table under an example dashboard state."""
    return dashboard.dashboard_filters(
        _wide(spark, base),
        years=[2023, 2024],
        regions=["Europe", "Asia"],
        segments=["High-Value", "Regular"],
        categories=["Electronics"],
    )


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """The four headline KPIs: gross sales, profit, margin, average order value."""
    return dashboard.kpi_summary(_lines(spark, base))


def kpi_sparklines(spark: SparkSession, base: str) -> DataFrame:
    """The four KPIs per month."""
    return dashboard.kpi_sparklines(_lines(spark, base), "Month")


def sales_trend(spark: SparkSession, base: str, granularity: str | None = "Quarter") -> DataFrame:
    """Gross sales, profit and margin per quarter (or year or month)."""
    return dashboard.sales_trend(_lines(spark, base), granularity)


def sales_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales per region, stacked by sales channel."""
    return dashboard.sales_by_region(_lines(spark, base), "SalesChannel")


def sales_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales and margin per sales channel."""
    return dashboard.sales_by_channel(_lines(spark, base))


def category_treemap(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales and margin per product category."""
    return dashboard.category_treemap(_lines(spark, base))


def segment_share(spark: SparkSession, base: str) -> DataFrame:
    """Each customer segment's share of gross sales, with its margin."""
    return dashboard.segment_share(_customer_sales(spark, base))


def yoy_growth_pct(spark: SparkSession, base: str, granularity: str | None = "Year") -> DataFrame:
    """Growth of gross sales against the previous year with sales."""
    return dashboard.yoy_growth_pct(_lines(spark, base), granularity)


def in_top_n(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Products ranked within the top n by gross sales, ties included."""
    return dashboard.in_top_n(_lines(spark, base), n)


def kpi_delta(spark: SparkSession, base: str) -> DataFrame:
    """Yearly gross sales growth and its direction."""
    return dashboard.kpi_delta(_lines(spark, base))


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Every panel of the unfiltered dashboard, quarterly trend, top 10."""
    return dashboard.dashboard_refresh_star(*read_star(spark, base), granularity="Quarter", top_n=10)


def country_margin(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales, profit, margin and active customers per country."""
    return dashboard.country_margin(_customer_sales(spark, base))


def weekday_sales(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales, lines and average order value per weekday."""
    return dashboard.weekday_sales(_lines(spark, base))


def segment_quarter_trend(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly gross sales and margin per customer segment."""
    return dashboard.segment_quarter_trend(_customer_sales(spark, base, ("SaleYear", "SaleQuarter")))


def channel_region_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year gross sales growth per region and channel."""
    return dashboard.channel_region_growth(_lines(spark, base))


def subcategory_drilldown(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales, margin and products per category and subcategory."""
    return dashboard.subcategory_drilldown(_lines(spark, base))


# ---- profiles and reports --------------------------------------------------


def transaction_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row fact profile: rows, date range, exact distinct counts."""
    return reports.transaction_profile(read_facts(spark, base))


def product_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row product master profile."""
    return reports.product_profile(read_products(spark, base))


def category_costs(spark: SparkSession, base: str) -> DataFrame:
    """Product count and cost range per category."""
    return reports.category_costs(read_products(spark, base))


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row customer dimension profile."""
    return reports.customer_profile(read_customers(spark, base))


def segment_countries(spark: SparkSession, base: str) -> DataFrame:
    """Customers and sorted countries per segment."""
    return reports.segment_countries(read_customers(spark, base))


def region_profit_report(spark: SparkSession, base: str) -> DataFrame:
    """Regions by profit with a GRAND TOTAL row."""
    return reports.region_profit_report(read_facts(spark, base), read_products(spark, base))


def region_profit_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Profit per region plus a total row."""
    return reports.region_profit_rollup(read_facts(spark, base), read_products(spark, base))


def top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k best-selling products on the fact's own product id."""
    return reports.top_products(read_facts(spark, base), read_products(spark, base), k)


def top_products_by_region(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k best-selling products within each region."""
    return reports.top_products_by_region(read_facts(spark, base), k)


def customer_sales_ranking(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The top k customers by gross sales."""
    return reports.customer_sales_ranking(read_facts(spark, base), read_products(spark, base), k)


def collated_region_sales(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales per region, names compared ignoring case, accents, trailing spaces."""
    return reports.collated_region_sales(read_facts(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Late-loaded rows and longest delay per sale month."""
    return reports.late_arrival_profile(read_facts(spark, base))


# ---- quality ---------------------------------------------------------------


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each star table next to the expected count."""
    facts, products, customers = read_star(spark, base)
    return quality.row_counts(
        {"transaction_facts": facts, "product_catalog": products, "customer_profiles": customers}
    )


def date_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Sale-date coverage of the fact table."""
    return quality.date_range_check(read_facts(spark, base))


def quarter_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows per quarter, flagged outside the expected band."""
    return quality.quarter_distribution(read_facts(spark, base))


def dimension_values(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct values of region, channel, segment and category."""
    return quality.dimension_values(*read_star(spark, base))


def join_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Orphan counts for product and customer keys, PASS or FAIL."""
    return quality.join_integrity(*read_star(spark, base))


def grand_total_proof(spark: SparkSession, base: str) -> DataFrame:
    """Profit summed per row against the wrong formula from separate sums."""
    return quality.grand_total_proof(read_facts(spark, base), read_products(spark, base))


def reconcile_totals(spark: SparkSession, base: str) -> DataFrame:
    """Region profits against the independently computed grand total."""
    return quality.reconcile_totals(read_facts(spark, base), read_products(spark, base), ["region"])


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by more than one row in the star tables."""
    facts, products, customers = read_star(spark, base)
    return quality.duplicate_keys(
        {
            "transaction_facts": (facts, "transaction_id"),
            "product_catalog": (products, "product_id"),
            "customer_profiles": (customers, "customer_id"),
        }
    )


def dimension_violations(spark: SparkSession, base: str) -> DataFrame:
    """NOT NULL and length breaches in the dimension tables."""
    return quality.dimension_violations(read_products(spark, base), read_customers(spark, base))


# ---- deliveries ------------------------------------------------------------


def conform_transaction_lines(spark: SparkSession, base: str) -> DataFrame:
    """Violations of every delivered transaction line."""
    return delivery_csv.conform_lines(read_table(spark, base, "transaction_files"), delivery_csv.TRANSACTION_FIELDS)


def delivery_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered transaction file: line counts, repeats and re-sends."""
    return delivery_csv.delivery_file_audit(read_table(spark, base, "transaction_files"))


def delivery_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected transaction delivery lines with file, line number, raw text and failing fields."""
    lines = read_table(spark, base, "transaction_files")
    return delivery_csv.quarantine_rows(delivery_csv.check_lines(lines, delivery_csv.TRANSACTION_FIELDS))


def product_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected product master lines with file, line number, text without its carriage return, and failing fields."""
    lines = read_table(spark, base, "product_files")
    rejected = delivery_csv.quarantine_rows(delivery_csv.check_lines(lines, delivery_csv.PRODUCT_FIELDS))
    return rejected.withColumn("line", delivery_csv.strip_cr("line"))


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer dimension with one row per customer id."""
    return warehouse.current_customers(read_customers(spark, base))


def load_customer_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed customer rows shredded from the staged JSON deliveries, written and read back.

    Unreadable files are written next to the rows as a report.
    """
    files = read_table(spark, base, "customer_json_files")
    target = new_work_path(spark, "customer_json")
    writers.replace_table(customer_json.unreadable_files(files), f"{target}/unreadable")
    rows = customer_json.load_customer_elements(files).drop("received_at")
    return writers.replace_table(rows, f"{target}/customers")


def customer_key_errors(spark: SparkSession, base: str) -> DataFrame:
    """JSON customer elements whose key would fail a strict load."""
    return customer_json.customer_key_errors(read_table(spark, base, "customer_json_files"))


def json_file_preview(spark: SparkSession, base: str) -> DataFrame:
    """Byte size and first 80 characters of each staged JSON file."""
    return customer_json.json_file_preview(read_table(spark, base, "customer_json_files"))


def export_customers_csv(spark: SparkSession, base: str) -> DataFrame:
    """Customers loaded from JSON deliveries, exported as CSV and read back."""
    files = read_table(spark, base, "customer_json_files")
    rows = customer_json.load_customer_elements(files).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("customer_name").alias("CustomerName"),
        F.col("customer_segment").alias("CustomerSegment"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
    )
    target = new_work_path(spark, "customers_csv")
    writers.export_csv(rows, target)
    return writers.read_exported_csv(spark, target, rows.columns)


def current_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One current row per transaction id."""
    return warehouse.current_transactions(read_facts(spark, base))


def merge_transaction_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Facts with delivered transactions upserted, written as a new table and read back.

    Invalid delivery lines are kept in the stored split of the parsed
    deliveries (``status=quarantined``), written before the merge.
    """
    lines = read_table(spark, base, "transaction_files")
    root = new_work_path(spark, "merged_facts")
    # Parse the deliveries once: the stored split is both the quarantine
    # table (status=quarantined) and the input of the merge.
    split = new_work_path(spark, "delivery_split")
    delivery_csv.write_split(delivery_csv.check_lines(lines, delivery_csv.TRANSACTION_FIELDS), split)
    stored = delivery_csv.read_split(spark, split, delivery_csv.TRANSACTION_FIELDS, "loaded")
    merged = warehouse.merge_transaction_deliveries(read_facts(spark, base), lines, checked=stored)
    version = writers.publish_snapshot(merged, root)
    return writers.read_snapshot(spark, root, version).select(*merged.columns)


def upsert_customer_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension with JSON deliveries applied, written and read back."""
    merged = warehouse.upsert_customer_deliveries(read_customers(spark, base), read_table(spark, base, "customer_json_files"))
    root = new_work_path(spark, "merged_customers")
    version = writers.publish_snapshot(merged, root)
    return writers.read_snapshot(spark, root, version).select(*merged.columns)


def upsert_product_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Product catalog with CSV deliveries applied, written and read back."""
    merged = warehouse.upsert_product_deliveries(read_products(spark, base), read_table(spark, base, "product_files"))
    root = new_work_path(spark, "merged_products")
    version = writers.publish_snapshot(merged, root)
    return writers.read_snapshot(spark, root, version).select(*merged.columns)


# ---- stored tables ---------------------------------------------------------


def reload_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """The fact table written to a fresh target (replacing it) and read back."""
    return warehouse.reload_fact_table(read_facts(spark, base), new_work_path(spark, "facts"))


def optimize_fact_layout(spark: SparkSession, base: str) -> DataFrame:
    """The fact table rewritten by sale year, sorted by date and key, read back."""
    return warehouse.optimize_fact_layout(read_facts(spark, base), new_work_path(spark, "facts_by_year"))


def refresh_sales_extract(spark: SparkSession, base: str) -> DataFrame:
    """The wide table published as a SaleYear-partitioned extract and read back."""
    facts, products, customers = read_star(spark, base)
    wide = model.sales_enriched(warehouse.dealt_by_year(facts), products, customers)
    return warehouse.refresh_sales_extract(wide, new_work_path(spark, "sales_extract"))


def incremental_extract_refresh(
    spark: SparkSession, base: str, since: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """An extract built from rows loaded before ``since``, then refreshed by sale year; read back."""
    facts, products, customers = read_star(spark, base)
    target = new_work_path(spark, "incremental_extract")
    warehouse.build_initial_extract(facts, products, customers, target, since)
    warehouse.incremental_extract_refresh(facts, products, customers, target, since)
    return writers.read_partitions(spark, target, model.sales_enriched(facts, products, customers).schema)


def table_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Column statistics of the three star tables; also stored in the catalog for planning."""
    tables = {
        "transaction_facts": read_facts(spark, base),
        "product_catalog": read_products(spark, base),
        "customer_profiles": read_customers(spark, base),
    }
    suffix = zlib.crc32(base.encode("utf-8"))
    for name in tables:
        writers.analyze_table(spark, table_path(base, name), f"{name}_{suffix}")
    return warehouse.table_statistics(tables)


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """The post-load checklist as one table."""
    return warehouse.validation_report(*read_star(spark, base))


# ---- releases ----------------------------------------------------------------


def _star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return dict(zip(refresh.STAR, read_star(spark, base), strict=True))


def refresh_warehouse(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The wide sales table, one row per transaction, published with the star schema after all deliveries."""
    deliveries = [read_table(spark, base, name) for name in ("transaction_files", "product_files", "customer_json_files")]
    return refresh.refresh_warehouse(spark, root or new_work_path(spark, "warehouse"), _star(spark, base), *deliveries)


def accept_load(spark: SparkSession, base: str, root: str | None = None, expected: dict | None = None) -> DataFrame:
    """Checks that decide whether a load is published: expected and actual figures, PASS or FAIL."""
    return refresh.publish_accepted(spark, root or new_work_path(spark, "accepted"), _star(spark, base), expected)


def withdraw_delivery(spark: SparkSession, base: str, names: list[str] | None = None, root: str | None = None) -> DataFrame:
    """The fact table as if the named files had never arrived, written and read back.

    By default the file delivered last and the one with the greatest name among the facts go.
    """
    facts, lines = read_facts(spark, base), read_table(spark, base, "transaction_files")
    if names is None:
        last = lines.agg(F.max(F.struct("received_at", "file_name"))["file_name"]).first()[0]
        names = [name for name in (last, facts.agg(F.max("source_file")).first()[0]) if name is not None]
    return refresh.withdraw_deliveries(spark, root or new_work_path(spark, "withdrawn"), facts, lines, names)


def standardize_labels(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Facts with misspelt regions and channels corrected; customers with corrected segments are stored beside them."""
    target = root or new_work_path(spark, "standard_labels")
    return refresh.standardize_labels(spark, target, read_facts(spark, base), read_customers(spark, base))["transaction_facts"]


def date_range_kpis(
    spark: SparkSession,
    base: str,
    from_date: dt.date = dt.date(2023, 11, 15),
    to_date: dt.date = dt.date(2024, 2, 12),
    extract: str | None = None,
) -> DataFrame:
    """The four KPIs of a date range and of the equally long range before it, read from a stored extract.

    ``extract`` names one published by ``refresh_sales_extract``; without it a new one is made.
    """
    wide = _wide(spark, base)
    if extract is None:
        extract = new_work_path(spark, "sales_extract")
        warehouse.refresh_sales_extract(wide, extract)
    first, _ = dashboard.previous_range(from_date, to_date)
    return dashboard.date_range_kpis(warehouse.extract_between(spark, extract, wide.schema, first, to_date), from_date, to_date)


# ---- sales over time ---------------------------------------------------------


def profit_at_cost_in_force(spark: SparkSession, base: str) -> DataFrame:
    """Profit per quarter at the cost on the sale date and at today's cost."""
    return history.profit_at_cost_in_force(read_facts(spark, base), read_products(spark, base), read_table(spark, base, "product_files"))


def sales_restatement(spark: SparkSession, base: str, close_days: int = 7) -> DataFrame:
    """Sales per month as known at its close and as known now."""
    return history.sales_restatement(read_facts(spark, base), close_days)


def sales_growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Each year's change in gross sales, split into volumes, prices and range."""
    return history.sales_growth_drivers(read_facts(spark, base))


def demand_forecast(spark: SparkSession, base: str, last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Units each product is expected to sell in the twelve months after ``last_day``, beside those it sold."""
    return forecast.demand_forecast(read_facts(spark, base), last_day)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products bought on the same day by the same customer."""
    return baskets.products_bought_together(read_facts(spark, base))


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """The KPIs of every combination of dashboard filters, written and read back."""
    return writers.replace_table(dashboard.sales_cube(_wide(spark, base)), new_work_path(spark, "sales_cube"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers and sales per quarter of first purchase and quarters since."""
    return history.customer_retention(read_facts(spark, base))


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer with the time it was valid, written and read back."""
    found = history.customer_history(read_customers(spark, base), read_table(spark, base, "customer_json_files"))
    return writers.replace_table(found, new_work_path(spark, "customer_history"))


# ---- approximate profiles --------------------------------------------------


def approx_transaction_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fact profile with sketched distinct counts."""
    return approx.approx_transaction_profile(read_facts(spark, base))


def approx_top_products(spark: SparkSession, base: str) -> DataFrame:
    """Products with a large share of gross sales, found without shuffling every product."""
    return approx.approx_top_products(read_facts(spark, base))
