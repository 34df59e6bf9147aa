"""Costs, sales and customers over time, against plain Python on small and stored tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starledger import jobs
from starledger.plans import history
from starledger.schema import CUSTOMER_JSON_FILES, DELIVERY_LINES, PRODUCT_CSV_HEADER

from . import plain_parsers as plain
from .rows import customer, customers_df, fact, facts_df, product, products_df


def utc(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def deliveries(spark, *files):
    """Made-up product deliveries: (received, line, ...) for each file."""
    rows = []
    for name, (received, *lines) in enumerate(files):
        rows += [(f"{name}.csv", received, i + 1, line) for i, line in enumerate([PRODUCT_CSV_HEADER, *lines])]
    return spark.createDataFrame(rows, DELIVERY_LINES)


def test_a_later_cost_does_not_change_profit_at_sale(spark):
    facts = facts_df(spark, [fact(1, qty=2, price="10.00", date=dt.date(2024, 3, 1))])
    lines = deliveries(spark, (utc(2024, 4, 1), "P1,Name,Cat,Sub,5.00"))
    row = history.profit_at_cost_in_force(facts, products_df(spark, [product(cost="4.00")]), lines).first()
    assert tuple(row) == (2024, 1, Decimal("12.00"), Decimal("10.00"), Decimal("-2.00"))


def test_costs_hold_from_their_day_on(spark):
    lines = deliveries(
        spark,
        (utc(2024, 3, 10, 23, 59), "P1,N,C,S,1.00", "P1,N,C,S,2.00", "P9,N,C,S,3.00"),
        (utc(2024, 3, 20), "P1,N,C,S,\\N", "P1,N,C,S,wrong"),
    )
    catalog = products_df(spark, [product(cost="7.00"), product(cost="4.00"), product("P2", cost=None)])
    costs = {(r["product_id"], r["since"]): (r["cost_price"], r["valid_to"]) for r in history.cost_versions(catalog, lines).collect()}
    first, second = dt.date(2024, 3, 10), dt.date(2024, 3, 20)
    assert costs == {
        ("P1", history.ALWAYS): (Decimal("4.00"), first),
        ("P1", first): (Decimal("2.00"), second),
        ("P1", second): (None, None),
        ("P2", history.ALWAYS): (None, None),
        ("P9", history.ALWAYS): (None, first),
        ("P9", first): (Decimal("3.00"), None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profit_equals_a_look_up_for_each_sale(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    read = lambda name: pq.read_table(f"{base}/{name}.parquet").to_pylist()
    changes, start = defaultdict(list), {}
    for r in read("product_catalog"):
        known = [c for c in (start.get(r["product_id"]), r["cost_price"]) if c is not None]
        start[r["product_id"]] = min(known, default=None)
    for r in sorted(read("product_files"), key=lambda r: (r["received_at"], r["file_name"], r["line_no"])):
        if plain.is_data_line(r["line_no"], r["line"]):
            bad, typed = plain.check_line(r["line"], plain.PRODUCT_RULES)
            if not bad:
                changes[typed["product_id"]].append((r["received_at"].date(), typed["cost_price"]))
    expected = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in read("transaction_facts"):
        costs = [(history.ALWAYS, start.get(r["product_id"])), *changes[r["product_id"]]]
        held = [cost for since, cost in costs if since <= r["sale_date"]][-1]
        quarter = expected[r["sale_date"].year, (r["sale_date"].month + 2) // 3]
        quarter[0] += (r["unit_price"] - (held or 0)) * r["quantity"]
        quarter[1] += (r["unit_price"] - (costs[-1][1] or 0)) * r["quantity"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.profit_at_cost_in_force(spark, base).collect()}
    assert got == {k: (a, b, b - a) for k, (a, b) in expected.items()}


def test_corrections_after_the_close_are_a_change(spark):
    january = dt.date(2024, 1, 20)
    rows = [
        fact(1, qty=1, date=january, loaded=utc(2024, 2, 7, 23, 59)),
        fact(1, qty=1, date=january, loaded=utc(2024, 2, 7, 23, 59)),
        fact(1, qty=3, date=january, loaded=utc(2024, 2, 8)),
        # Moved to February by a correction.
        fact(2, qty=5, date=january, loaded=utc(2024, 1, 21)),
        fact(2, qty=5, date=dt.date(2024, 2, 1), loaded=utc(2024, 6, 1)),
    ]
    got = [tuple(r) for r in history.sales_restatement(facts_df(spark, rows)).orderBy("Period").collect()]
    assert got == [
        (dt.date(2024, 1, 1), Decimal("60.00"), Decimal("30.00"), Decimal("-30.00")),
        (dt.date(2024, 2, 1), Decimal("0.00"), Decimal("50.00"), Decimal("50.00")),
    ]


def test_customer_versions(spark):
    # Made-up customer deliveries for the test.
    bodies = [
        (utc(2024, 1, 1), '[{"CustomerID":"C1","CustomerName":"Cust","CustomerSegment":"Regular","City":"Paris","Country":"France"}]'),
        (utc(2024, 2, 1), '[{"CustomerID":"C1","City":"Rome"},{"CustomerID":"C1","City":"Oslo"},{"CustomerID":"C2"}]'),
        (utc(2024, 3, 1), '[{"CustomerID":"C1","City":"Oslo"}]'),
        (utc(2024, 4, 1), '[{"CustomerID":"C1","City":"Rome"}]'),
    ]
    files = spark.createDataFrame([(f"{i}.json", *b) for i, b in enumerate(bodies)], CUSTOMER_JSON_FILES)
    found = history.customer_history(customers_df(spark, [customer()]), files)
    got = sorted((r["CustomerID"], r["Version"], r["City"], str(r["ValidFrom"])[:7], str(r["ValidTo"])[:7]) for r in found.collect())
    assert got == [
        ("C1", 1, "Paris", "None", "2024-02"),
        ("C1", 2, "Oslo", "2024-02", "2024-04"),
        ("C1", 3, "Rome", "2024-04", "None"),
        ("C2", 1, None, "2024-02", "None"),
    ]
