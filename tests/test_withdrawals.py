"""Deliveries taken back: the facts are what they would be had the files never arrived."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import refresh, warehouse
from starledger.schema import CUSTOMER_JSON_FILES, DELIVERY_LINES
from starledger.sources.tables import read_table

from .compare import normalize
from .rows import customer, customers_df, fact, facts_df, product, products_df


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def deliveries(spark, files):
    """Made-up transaction deliveries, received a day apart: {name: [(id, quantity), ...]}."""
    rows = []
    for day, (name, sales) in enumerate(files.items(), 1):
        received = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
        lines = ["header", *[f"{i},P1,C1,2024-09-04,{n},10.00,Asia,Online" for i, n in sales]]
        rows += [(name, received, at, line) for at, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, DELIVERY_LINES)


def quantities(df):
    return {r["transaction_id"]: r["quantity"] for r in df.collect()}


def test_earlier_versions_return_and_later_ones_stay(spark, tmp_path):
    facts = facts_df(spark, [fact(1, qty=1), fact(2, qty=1), fact(9, qty=9, source=None)])
    lines = deliveries(spark, {"a": [(1, 2)], "bad": [(1, 50), (2, 50), (3, 50)], "copy of bad": [(1, 50), (2, 50), (3, 50)], "c": [(2, 3)]})
    assert quantities(warehouse.merge_transaction_deliveries(facts, lines)) == {1: 50, 2: 3, 3: 50, 9: 9}
    root = str(tmp_path / "store")
    for names in (["bad"], ["bad", "never arrived"], []):
        assert quantities(refresh.withdraw_deliveries(spark, root, facts, lines, names)) == {1: 2, 2: 3, 9: 9}
    # The file that brought the stored facts goes too.
    assert quantities(refresh.withdraw_deliveries(spark, root, facts, lines, ["f.csv"])) == {1: 2, 2: 3, 9: 9}
    assert quantities(refresh.withdraw_deliveries(spark, root, facts, lines, ["a", "c"])) == {9: 9}


def test_a_refresh_leaves_withdrawn_files_out(spark, tmp_path):
    root, facts = str(tmp_path / "store"), facts_df(spark, [fact(1, qty=1)])
    star = dict(zip(refresh.STAR, (facts, products_df(spark, [product()]), customers_df(spark, [customer()])), strict=True))
    others = (spark.createDataFrame([], DELIVERY_LINES), spark.createDataFrame([], CUSTOMER_JSON_FILES))
    refresh.withdraw_deliveries(spark, root, facts, deliveries(spark, {"bad": [(1, 50)]}), ["bad"])
    # The same lines come once more under another name, with a new file.
    again = deliveries(spark, {"bad": [(1, 50)], "bad again": [(1, 50)], "new": [(2, 7)]})
    wide = refresh.refresh_warehouse(spark, root, star, again, *others)
    assert {r["TransactionID"]: r["Quantity"] for r in wide.collect()} == {1: 1, 2: 7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_files_equal_a_merge_without_them(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    facts, lines = read_table(spark, base, "transaction_facts"), read_table(spark, base, "transaction_files")
    texts = {}
    for r in sorted(lines.collect(), key=lambda r: (r["received_at"], r["file_name"], r["line_no"])):
        texts.setdefault(r["file_name"], []).append((r["line_no"], r["line"].removesuffix("\r")))
    last = list(texts)[-1]
    gone = {name for name, text in texts.items() if text == texts[last]}
    gone.add(max(r[0] for r in facts.select("source_file").distinct().collect() if r[0] is not None))
    kept = lines.where(~F.col("file_name").isin(*gone))
    known = facts.where(F.col("source_file").isNull() | ~F.col("source_file").isin(*gone))
    restored = jobs.withdraw_delivery(spark, base)
    assert rows_of(restored) == rows_of(warehouse.merge_transaction_deliveries(known, kept))
