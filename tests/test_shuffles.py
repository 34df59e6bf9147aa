"""What the large jobs sort and send between tasks: no fact row is sorted before it is dealt, no wide row is shuffled."""

from __future__ import annotations

from starledger import jobs
from starledger.plans import refresh, warehouse
from starledger.schema import DELIVERY_LINES
from starledger.sources import releases, writers
from starledger.sources.tables import read_facts, read_table

from .rows import fact, facts_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_are_dealt_before_they_are_sorted(spark, sf0001):
    below = _plan(warehouse.current_transactions(read_facts(spark, sf0001))).split("Exchange")[-1]
    assert "Scan parquet" in below and "Sort" not in below


def _stored(spark, monkeypatch, module, function: str, run) -> list[str]:
    """Plans of the tables with a SaleYear that ``run`` passes to a writing function."""
    plans, write = [], getattr(module, function)

    def spy(*args, **kwargs):
        plans.extend(_plan(a) for a in args if hasattr(a, "columns") and "SaleYear" in a.columns)
        return write(*args, **kwargs)

    monkeypatch.setattr(module, function, spy)
    run()
    return plans


def _no_wide_shuffle(plan: str) -> bool:
    above = plan.split("Join")[0]
    return "Join" in plan and "Exchange" not in above and "Exchange" in plan


def test_extract_shuffles_facts_not_wide_rows(spark, sf0001, monkeypatch):
    plans = _stored(spark, monkeypatch, writers, "publish_snapshot", lambda: jobs.refresh_sales_extract(spark, sf0001))
    assert len(plans) == 1 and all(map(_no_wide_shuffle, plans))


def test_partial_refresh_shuffles_facts_not_wide_rows(spark, sf0001, monkeypatch):
    plans = _stored(spark, monkeypatch, writers, "publish_partitions", lambda: jobs.incremental_extract_refresh(spark, sf0001))
    assert len(plans) == 2 and all(map(_no_wide_shuffle, plans))


def test_release_shuffles_facts_not_wide_rows(spark, sf0001, monkeypatch):
    plans = _stored(spark, monkeypatch, releases.Release, "write", lambda: jobs.refresh_warehouse(spark, sf0001))
    assert len(plans) == 1 and all(map(_no_wide_shuffle, plans))


def test_merge_drops_no_rows_by_sorting_before_the_shuffle(spark, sf0001):
    plan = _plan(warehouse.merge_transaction_deliveries(read_facts(spark, sf0001), read_table(spark, sf0001, "transaction_files")))
    assert "row_number" in plan and "Partial" not in plan


def test_merged_facts_stay_where_they_are_read(spark):
    facts = facts_df(spark, [fact(i) for i in range(40, 0, -1)]).coalesce(1)
    merged = warehouse.merge_transaction_deliveries(facts, spark.createDataFrame([], DELIVERY_LINES))
    assert [r["transaction_id"] for r in merged.collect()] == list(range(40, 0, -1))


def test_withdrawal_drops_no_rows_by_sorting_before_the_shuffle(spark, sf0001, monkeypatch):
    plans, write = {}, releases.Release.write

    def spy(self, name, table, *args):
        plans[name] = _plan(table)
        return write(self, name, table, *args)

    monkeypatch.setattr(releases.Release, "write", spy)
    jobs.withdraw_delivery(spark, sf0001)
    assert "row_number" in plans["transaction_facts"] and "Partial" not in plans["transaction_facts"]


def test_withdrawal_leaves_facts_of_other_files_where_they_are(spark):
    facts = facts_df(spark, [fact(i, source=f"f{i % 2}") for i in range(40, 0, -1)]).coalesce(1)
    left = refresh.without_files(facts, "source_file", spark.createDataFrame([("f1",)], "file_name string"))
    assert "Exchange hashpartitioning(source_file" not in _plan(left)
    assert [r["transaction_id"] for r in left.collect()] == list(range(40, 0, -2))


def test_releases_are_written_compactly(spark, tmp_path):
    releases.Release(spark, str(tmp_path)).write("a", spark.range(3))
    files = [f.name for f in tmp_path.rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_published_partitions_are_written_compactly(spark, tmp_path):
    writers.publish_partitions(spark.range(3).selectExpr("id", "2024 AS y"), str(tmp_path), "y")
    files = [f.name for f in (tmp_path / "data").rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
