"""Approximate profiles against exact brute-force answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from starledger.plans import approx
from starledger.sources.tables import read_facts

from .rows import fact, facts_df


def test_sketched_counts_are_exact_for_small_domains(spark):
    regions = ["Asia", "asia", "Asia ", "", None, "Europe"]
    facts = facts_df(spark, [fact(i, product=f"P{i % 3}", region=r) for i, r in enumerate(regions * 5)])
    row = approx.approx_transaction_profile(facts).first()
    assert (row["TotalRows"], row["Regions"], row["Channels"], row["Products"], row["Customers"]) == (30, 5, 1, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sketched_counts_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    path = os.path.join(base, "transaction_facts.parquet")
    exact = duckdb.connect().execute(
        f"SELECT count(DISTINCT region), count(DISTINCT sales_channel), count(DISTINCT product_id),"
        f" count(DISTINCT customer_id), count(*) FROM read_parquet('{path}')"
    ).fetchone()
    row = approx.approx_transaction_profile(read_facts(spark, base)).first()
    got = (row["Regions"], row["Channels"], row["Products"], row["Customers"])
    for g, e in zip(got, exact[:4]):
        assert (g == e) if e < 100 else abs(g - e) <= 0.05 * e
    assert row["TotalRows"] == exact[4]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_products_reported_with_exact_sales(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    path = os.path.join(base, "transaction_facts.parquet")
    rows = duckdb.connect().execute(
        f"SELECT product_id, CAST(sum(quantity * unit_price) AS DOUBLE) FROM read_parquet('{path}') GROUP BY 1"
    ).fetchall()
    total = sum(g for _, g in rows)
    share = {p: 100 * g / total for p, g in rows}
    got = {r["ProductID"]: r for r in approx.approx_top_products(read_facts(spark, base)).collect()}
    assert {p for p, s in share.items() if s >= 2.0} <= set(got)
    assert not {p for p in got if share[p] < 0.5}
    exact = dict(rows)
    for p, r in got.items():
        assert abs(r["GrossSales"] - exact[p]) <= 0.005 * total
        assert abs(r["SharePct"] - share[p]) < 1e-6


def test_heavy_product_spread_thinly_is_still_found(spark):
    # Product H holds 3% of sales spread evenly over every task's rows; the rest is many light products.
    rows = []
    for i in range(4000):
        rows.append(fact(i, product=f"L{i}", price="10.00"))
    for i in range(124):
        rows.append(fact(10000 + i, product="H", price="10.00"))
    facts = facts_df(spark, rows).repartition(8)
    got = {r["ProductID"] for r in approx.approx_top_products(facts).collect()}
    assert got == {"H"}


def test_heavy_product_found_when_returns_are_large(spark):
    # Made-up sales for the test: returns cancel 95% of the light products' sales, so
    # product H (about 3% of the net total) is under 0.25% of positive sales everywhere.
    rows = []
    for i in range(400):
        rows.append(fact(i, product=f"L{i}", qty=10, price="10.00"))
        rows.append(fact(1000 + i, product=f"L{i}", qty=-19, price="5.00"))
    for i in range(6):
        rows.append(fact(5000 + i, product="H", qty=10, price="1.00"))
    facts = facts_df(spark, rows).repartition(8)
    got = {r["ProductID"]: r for r in approx.approx_top_products(facts).collect()}
    net = 400 * 5 + 60
    assert set(got) == {"H"}
    assert abs(got["H"]["SharePct"] - 100 * 60 / net) < 1e-9
