"""Physical-plan properties of the batch jobs: no cartesian products, no Python on the row path,
filters reaching the scans, and no full customer join where no customer attribute is shown."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from starledger import jobs

# Jobs that write or read back stored output are planned against files they
# wrote; their plans are covered by the writer tests.
WRITING = {
    "load_customer_json",
    "export_customers_csv",
    "merge_transaction_deliveries",
    "upsert_customer_deliveries",
    "upsert_product_deliveries",
    "reload_fact_table",
    "optimize_fact_layout",
    "refresh_sales_extract",
    "incremental_extract_refresh",
    "table_statistics",
}
BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_row_python(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "approx_top_products":
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dashboard_filters_reach_the_scans(spark, sf0001):
    plan = plan_text(jobs.dashboard_filters(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2023-01-01)" in plan
    assert "In(region, [Asia,Europe])" in plan
    assert "EqualTo(product_category,Electronics)" in plan
    assert "In(customer_segment, [High-Value,Regular])" in plan


def scans(df) -> dict[str, list[str]]:
    """Read schema of each Parquet scan in the plan, keyed by table file name."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    found: dict[str, list[str]] = {}
    for line in out.getvalue().splitlines():
        if "FileScan parquet" in line:
            table = line.split("Location: InMemoryFileIndex(1 paths)[")[1].split("]")[0].rsplit("/", 1)[1]
            found.setdefault(table, []).append(line.split("ReadSchema: ")[1])
    return found


@pytest.mark.parametrize("name", ["kpi_summary", "sales_trend", "in_top_n", "gross_sales", "weekday_sales"])
def test_customer_free_panels_read_only_customer_keys(spark, sf0001, name):
    customer_scans = scans(getattr(jobs, name)(spark, sf0001))["customer_profiles.parquet"]
    assert customer_scans == ["struct<customer_id:string>"]


def test_segment_panel_joins_customers_after_summing(spark, sf0001):
    df = jobs.segment_share(spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "Join [__fact_customer_id" in line)
    below = "\n".join(plan.splitlines()[join_line:])
    assert "HashAggregate(keys=[__fact_customer_id" in below
    fact_scan = scans(df)["transaction_facts.parquet"][0]
    assert "source_file" not in fact_scan and "loaded_at" not in fact_scan


def test_wide_table_reads_only_needed_columns(spark, sf0001):
    fact_scan = scans(jobs.gross_sales(spark, sf0001))["transaction_facts.parquet"][0]
    for unused in ("transaction_id", "source_file", "loaded_at", "sale_date"):
        assert unused not in fact_scan


@pytest.mark.parametrize("name", ["orphan_products", "orphan_customers"])
def test_orphan_rows_come_from_a_broadcast_semi_join(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    top = out.getvalue().split("== Physical Plan ==")[1]
    semi = next(line for line in top.splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi
