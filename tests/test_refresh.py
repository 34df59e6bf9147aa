"""Releases: tables that change together, refused loads and repeated refreshes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.functions.labels import declared_value
from starledger.plans import dashboard, model, refresh, warehouse
from starledger.plans.quality import DuplicateKeysError
from starledger.sources.releases import Release, latest_release, read_release
from starledger.sources.tables import read_star, read_table

from .compare import normalize
from .rows import customer, customers_df, fact, facts_df, product, products_df


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def small_star(spark, facts, products=None):
    tables = (facts_df(spark, facts), products_df(spark, products or [product()]), customers_df(spark, [customer()]))
    return dict(zip(refresh.STAR, tables, strict=True))


def test_readers_see_the_tables_of_one_release(spark, tmp_path):
    root, one = str(tmp_path / "store"), spark.range(1)
    schemas = {"a": one.schema, "b": one.schema}
    first = Release(spark, root)
    first.write("a", spark.range(3))
    first.write("b", spark.range(3))
    assert latest_release(spark, root) is None
    first.publish()
    started = read_release(spark, root, schemas)
    second = Release(spark, root)
    second.write("a", spark.range(5))
    assert [t.count() for t in read_release(spark, root, schemas).values()] == [3, 3]
    second.publish()
    assert [t.count() for t in read_release(spark, root, schemas).values()] == [5, 3]
    assert [t.count() for t in started.values()] == [3, 3]


def test_a_failing_load_is_not_published(spark, tmp_path):
    root, band = str(tmp_path / "store"), (1, 10)
    expected = dict.fromkeys(["transactions", "products", "customers", "quarters_in_band", "regions", "channels", "segments", "countries"], 1)
    expected |= {"earliest_date": "2024-09-04", "latest_date": "2024-09-04"}
    good, bad = small_star(spark, [fact(1)]), small_star(spark, [fact(1, product="P2")])
    passed = refresh.publish_accepted(spark, root, good, expected, band)
    assert passed.where("Result != 'PASS'").count() == 0 and passed.count() == 13
    before = latest_release(spark, root)
    failed = refresh.publish_accepted(spark, root, bad, expected, band).where("Result = 'FAIL'").collect()
    assert [tuple(r) for r in failed] == [("unmatched_products", "0", "1", "FAIL")]
    assert latest_release(spark, root) == before
    assert read_release(spark, root, refresh.STAR)["transaction_facts"].first()["product_id"] == "P1"
    empty = {name: table.limit(0) for name, table in good.items()}
    assert refresh.publish_accepted(spark, root, empty, expected, band).where("Actual IS NULL").count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_warehouse_joins_the_merged_tables(spark, data_root, tmp_path, folder):
    base, root = os.path.join(data_root, folder), str(tmp_path / "store")
    published = jobs.refresh_warehouse(spark, base, root)
    facts, products, customers = read_star(spark, base)
    merged = (
        warehouse.merge_transaction_deliveries(facts, read_table(spark, base, "transaction_files")),
        warehouse.upsert_product_deliveries(products, read_table(spark, base, "product_files")),
        warehouse.upsert_customer_deliveries(customers, read_table(spark, base, "customer_json_files")),
    )
    assert rows_of(published) == rows_of(model.sales_enriched(*merged))
    assert published.count() == published.select("TransactionID").distinct().count()
    release = latest_release(spark, root)
    assert rows_of(jobs.refresh_warehouse(spark, base, root)) == rows_of(published)
    assert latest_release(spark, root) == release
    # Without the mark the same deliveries are applied again, with the same result.
    again = Release(spark, root)
    again.publish()
    assert rows_of(jobs.refresh_warehouse(spark, base, root)) == rows_of(published)
    assert latest_release(spark, root)["release"] > again.name


def test_repeated_keys_publish_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh.warehouse, "merge_checked_products", lambda products, lines: products)
    root, star = str(tmp_path / "store"), small_star(spark, [fact(1)], [product(), product()])
    lines = spark.createDataFrame([], "file_name string, received_at timestamp, line_no int, line string")
    files = spark.createDataFrame([], "file_name string, received_at timestamp, body string")
    with pytest.raises(DuplicateKeysError):
        refresh.refresh_warehouse(spark, root, star, lines, lines, files)
    assert latest_release(spark, root) is None


def test_labels_are_corrected_and_the_rest_listed(spark, tmp_path):
    spellings = {" Europe": "Europe", "NORTH -america": "North America", "asia\t": "Asia", "Asien": None, "": None, None: None}
    rows = spark.createDataFrame([(s,) for s in spellings], "label string")
    got = {r[0]: r[1] for r in rows.select("label", declared_value(F.col("label"), refresh.DECLARED["region"])).collect()}
    assert got == spellings
    facts = facts_df(spark, [fact(1, region="asia"), fact(2, region="Asien"), fact(3, region="Asien"), fact(4, region=None, channel="on-line")])
    stored = refresh.standardize_labels(spark, str(tmp_path), facts, customers_df(spark, [customer(segment="high value"), customer(segment="VIP")]))
    assert sorted((r["transaction_id"], r["region"], r["sales_channel"]) for r in stored["transaction_facts"].collect())[0] == (1, "Asia", "Online")
    assert {r["customer_segment"] for r in stored["customer_profiles"].collect()} == {"High-Value", "VIP"}
    assert sorted(map(tuple, stored["unknown_labels"].collect())) == [("customer_segment", "VIP", 1), ("region", "Asien", 2)]
    again = refresh.standardize_labels(spark, str(tmp_path), stored["transaction_facts"], stored["customer_profiles"])
    assert rows_of(again["transaction_facts"]) == rows_of(stored["transaction_facts"])


def test_a_date_range_reads_only_its_years(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "extract")
    wide = model.sales_enriched(*read_star(spark, base))
    warehouse.refresh_sales_extract(wide, root)
    first, last = dt.date(2022, 1, 10), dt.date(2022, 1, 31)
    assert dashboard.previous_range(first, last) == (dt.date(2021, 12, 19), dt.date(2022, 1, 9))
    between = warehouse.extract_between(spark, root, wide.schema, dt.date(2021, 12, 19), last)
    scan = between._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 2
    empty = dashboard.date_range_kpis(between, dt.date(1999, 1, 1), dt.date(1999, 1, 1)).collect()
    assert [tuple(r)[3:] for r in empty] == [(None,) * 4] * 2
