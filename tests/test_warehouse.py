"""Merges, stored tables and extracts: brute-force references, round trips and re-runs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.plans import model, warehouse
from starledger.sources import delivery_csv, writers
from starledger.sources.tables import read_customers, read_facts, read_products, read_star, read_table

from . import plain_parsers as plain
from .compare import normalize


def _multiset(df):
    return normalize([tuple(r) for r in df.collect()])


def test_current_transactions_keeps_latest_load(spark, sf001):
    raw = pq.read_table(os.path.join(sf001, "transaction_facts.parquet")).to_pylist()
    latest = {}
    for r in raw:
        t = r["transaction_id"]
        if t not in latest or r["loaded_at"] > latest[t]["loaded_at"]:
            latest[t] = r
    got = {r["transaction_id"]: r for r in warehouse.current_transactions(read_facts(spark, sf001)).collect()}
    assert set(got) == set(latest)
    for t, r in latest.items():
        assert got[t]["loaded_at"] == r["loaded_at"].replace(tzinfo=None) and got[t]["quantity"] == r["quantity"]


def _apply_in_order(start: dict, deliveries: list, key: str):
    current = dict(start)
    for _, row in sorted(deliveries, key=lambda d: d[0]):
        current[row[key]] = row
    return current


def test_product_upsert_matches_sequential_application(spark, sf001):
    catalog = pq.read_table(os.path.join(sf001, "product_catalog.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(sf001, "product_files.parquet")).to_pylist()
    start = {r["product_id"]: r for r in catalog}
    deliveries = []
    for r in lines:
        if plain.is_data_line(r["line_no"], r["line"]):
            bad, typed = plain.check_line(r["line"], plain.PRODUCT_RULES)
            if not bad:
                deliveries.append(((r["received_at"], r["file_name"], r["line_no"]), typed))
    expected = _apply_in_order(start, deliveries, "product_id")
    got = warehouse.upsert_product_deliveries(read_products(spark, sf001), read_table(spark, sf001, "product_files"))
    rows = {r["product_id"]: r.asDict() for r in got.collect()}
    assert set(rows) == set(expected)
    changed_ids = {d[1]["product_id"] for d in deliveries}
    for pid in changed_ids:
        assert rows[pid] == {k: expected[pid][k] for k in rows[pid]}, pid


def test_customer_upsert_matches_sequential_application(spark, sf001):
    profiles = pq.read_table(os.path.join(sf001, "customer_profiles.parquet")).to_pylist()
    files = pq.read_table(os.path.join(sf001, "customer_json_files.parquet")).to_pylist()
    start = {r["customer_id"]: r for r in profiles}
    deliveries = []
    names = ["customer_id", "customer_name", "customer_segment", "city", "country"]
    for f in files:
        kept, _ = plain.json_customers(f["body"])
        for idx, *values in kept:
            deliveries.append(((f["received_at"], f["file_name"], idx), dict(zip(names, values))))
    expected = _apply_in_order(start, deliveries, "customer_id")
    got = warehouse.upsert_customer_deliveries(read_customers(spark, sf001), read_table(spark, sf001, "customer_json_files"))
    rows = {r["customer_id"]: r.asDict() for r in got.collect()}
    assert set(rows) == set(expected)
    for cid in {d[1]["customer_id"] for d in deliveries}:
        assert rows[cid] == {k: expected[cid][k] for k in names}, cid


def test_transaction_merge_applies_latest_delivery_and_skips_resends(spark, sf001):
    lines = read_table(spark, sf001, "transaction_files")
    merged = warehouse.merge_transaction_deliveries(read_facts(spark, sf001), lines)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    delivered = warehouse.delivered_transactions(lines)
    last = warehouse.latest_per_key(delivered, "transaction_id", ["loaded_at", "file_name", "line_no"])
    joined = last.alias("d").join(merged.alias("m"), "transaction_id")
    assert joined.where(F.col("d.quantity") != F.col("m.quantity")).count() == 0
    assert joined.where(F.col("d.source_file") != F.col("m.source_file")).count() == 0
    resent = delivery_csv.delivery_file_audit(lines).where("resent_of is not null").select("file_name")
    assert merged.join(resent, merged["source_file"] == resent["file_name"], "left_semi").count() == 0
    ids = read_facts(spark, sf001).select("transaction_id").union(delivered.select("transaction_id")).distinct()
    assert merged.count() == ids.count()


def test_merge_is_idempotent(spark, sf0001):
    lines = read_table(spark, sf0001, "transaction_files")
    once = warehouse.merge_transaction_deliveries(read_facts(spark, sf0001), lines)
    twice = warehouse.merge_transaction_deliveries(once, lines)
    assert _multiset(once) == _multiset(twice)


def test_reload_replaces_and_refuses_own_input(spark, sf0001, tmp_path):
    facts = read_facts(spark, sf0001)
    target = str(tmp_path / "facts")
    first = _multiset(warehouse.reload_fact_table(facts, target))
    again = _multiset(warehouse.reload_fact_table(facts, target))
    assert again == _multiset(facts) == first
    with pytest.raises(ValueError):
        writers.replace_table(spark.read.parquet(target), target)


def test_optimized_layout_partitions_and_sorts(spark, sf0001, tmp_path):
    facts = read_facts(spark, sf0001)
    target = str(tmp_path / "by_year")
    out = warehouse.optimize_fact_layout(facts, target)
    assert _multiset(out.drop("sale_year")) == _multiset(facts)
    years = sorted(p.name for p in (tmp_path / "by_year").iterdir() if p.name.startswith("sale_year="))
    assert years == [f"sale_year={y}" for y in range(2020, 2026)]
    for part in (tmp_path / "by_year" / "sale_year=2023").glob("*.parquet"):
        t = pq.read_table(part, columns=["sale_date", "transaction_id"]).to_pylist()
        keys = [(r["sale_date"], r["transaction_id"]) for r in t]
        assert keys == sorted(keys)


def test_snapshot_publish_and_incremental_refresh_equal_full_rebuild(spark, sf0001, tmp_path):
    facts, products, customers = read_star(spark, sf0001)
    wide = model.sales_enriched(facts, products, customers)
    root = str(tmp_path / "extract")
    first = _multiset(warehouse.refresh_sales_extract(wide, root))
    second = _multiset(warehouse.refresh_sales_extract(wide, root))
    assert first == second == _multiset(wide)

    since = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    target = str(tmp_path / "incremental")
    warehouse.build_initial_extract(facts, products, customers, target, since)
    before = writers.read_partitions(spark, target, wide.schema)
    early = facts.where(F.col("loaded_at") < F.lit(since))
    years = warehouse.incremental_extract_refresh(facts, products, customers, target, since)
    after = writers.read_partitions(spark, target, wide.schema)
    assert _multiset(after) == _multiset(wide)
    # A reader that started before the refresh still gets the whole earlier extract.
    assert _multiset(before) == _multiset(model.sales_enriched(early, products, customers))
    kept = {f for f in before.inputFiles() if int(f.split("SaleYear=")[1].split("/")[0]) not in years}
    assert kept == set(before.inputFiles()) & set(after.inputFiles())


def test_rows_written_but_not_published_stay_unseen(spark, tmp_path):
    root = str(tmp_path / "years")
    rows = spark.createDataFrame([(1, 2023), (2, 2024), (3, None)], "id int, year int")
    writers.publish_partitions(rows, root, "year")
    later = spark.createDataFrame([(4, 2024)], rows.schema)
    writers._write_version(later, root, ["year"])
    assert _multiset(writers.read_partitions(spark, root, rows.schema)) == _multiset(rows)
    writers.publish_partitions(later, root, "year")
    got = writers.read_partitions(spark, root, rows.schema).collect()
    assert sorted(r["id"] for r in got) == [1, 3, 4]


def test_an_extract_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([], "id int, year int")
    writers.publish_partitions(rows, str(tmp_path / "years"), "year")
    assert writers.read_partitions(spark, str(tmp_path / "years"), rows.schema).count() == 0


def test_a_text_like_the_null_mark_survives_the_csv_export(spark, tmp_path):
    rows = spark.createDataFrame([("1", "\\N"), ("2", None), ("3", "\\\\N"), ("4", "a\\N"), ("5", "N")], "id string, city string")
    writers.export_csv(rows, str(tmp_path / "csv"))
    assert _multiset(writers.read_exported_csv(spark, str(tmp_path / "csv"), rows.columns)) == _multiset(rows)


def test_build_warehouse_reports_and_publishes_only_clean_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    for sub in ("transactions", "products", "customers"):
        (landing / sub).mkdir(parents=True)
    tx_header = "TransactionID,ProductID,CustomerID,SaleDate,Quantity,UnitPrice,Region,SalesChannel"
    (landing / "transactions" / "t1.csv").write_text(
        "\n".join([tx_header, "1,P1,C1,2024-01-01,1,1.00,Asia,Online", "2,P1,C1,2024-01-02,x,1.00,Asia,Online", ""]),
        encoding="utf-8",
    )
    (landing / "transactions" / "t2.csv").write_text(
        "\n".join([tx_header, "1,P1,C1,2024-01-01,2,1.00,Asia,Online", "3,P2,C2,2024-01-03,1,2.00,Europe,Partner"]),
        encoding="utf-8",
    )
    (landing / "products" / "p.csv").write_text(
        "\n".join(["ProductID,ProductName,ProductCategory,ProductSubcategory,CostPrice", "P1,One,Cat,Sub,0.50",
                   "P2,Two,Cat,Sub,\\N", "P3-TOO-LONG-ID,Three,Cat,Sub,1.00"]),
        encoding="utf-8",
    )
    # Made-up customer deliveries for the test: one over-long key, one scalar element, one cut-off file.
    (landing / "customers" / "c1.json").write_text(
        '[{"CustomerID":"C1","CustomerSegment":"New"},{"CustomerID":"C0000000000002"},7]', encoding="utf-8"
    )
    (landing / "customers" / "c2.json").write_text('[{"CustomerID":"C3"', encoding="utf-8")
    target = str(tmp_path / "warehouse")
    report = {r["table_name"]: tuple(r)[1:] for r in warehouse.build_warehouse(spark, str(landing), target).collect()}
    assert report == {
        "sales_transactions": (4, 3, 1, 1, "FAIL"),
        "product_master": (3, 2, 1, 0, "PASS"),
        "customer_demographics": (2, 1, 1, 0, "PASS"),
    }
    assert not (tmp_path / "warehouse" / "sales_transactions").exists()
    products = writers.read_snapshot(spark, f"{target}/product_master")
    assert sorted(r["product_id"] for r in products.collect()) == ["P1", "P2"]
    quarantined = spark.read.parquet(f"{target}/sales_transactions_quarantine").collect()
    assert [(r["file_name"], r["line_no"], r["violations"]) for r in quarantined] == [("t1.csv", 3, ["quantity"])]


@pytest.mark.parametrize("table", ["transaction_facts", "product_catalog", "customer_profiles"])
def test_column_statistics_match_duckdb(spark, data_root, table):
    import duckdb

    from starledger.plans import quality

    base = os.path.join(data_root, "odd")
    df = read_table(spark, base, table)
    got = {r["column_name"]: tuple(r)[2:] for r in quality.column_statistics(df, table).collect()}
    con = duckdb.connect()
    path = os.path.join(base, f"{table}.parquet")
    for f in df.schema.fields:
        is_text = f.dataType.typeName() == "string"
        length = f"max(length(\"{f.name}\"))" if is_text else "NULL"
        row = con.execute(
            f'SELECT count(*), count(*) - count("{f.name}"), count(DISTINCT "{f.name}"), {length} '
            f"FROM read_parquet('{path}')"
        ).fetchone()
        assert got[f.name] == tuple(row), f.name


def test_publish_refuses_a_root_its_input_reads(spark, sf0001, tmp_path):
    root = str(tmp_path / "snap")
    writers.publish_snapshot(read_facts(spark, sf0001), root)
    current = writers.read_snapshot(spark, root)
    with pytest.raises(ValueError):
        writers.publish_snapshot(current, root)
    assert writers.current_version(spark, root) is not None
