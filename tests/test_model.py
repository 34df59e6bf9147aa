"""The wide table, its customer-free form and the text and JSON helpers."""

from __future__ import annotations

import os

import pytest

from starledger.functions.text import collate_keys
from starledger.plans import model
from starledger.sources.tables import read_star

from .compare import normalize
from .rows import customer, customers_df, fact, facts_df, product, products_df


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sales_lines_has_the_wide_rows_without_customer_columns(spark, data_root, folder):
    facts, products, customers = read_star(spark, os.path.join(data_root, folder))
    wide = model.sales_enriched(facts, products, customers).drop(*model.CUSTOMER_ATTRIBUTES)
    lines = model.sales_lines(facts, products, customers)
    assert lines.columns == wide.columns
    assert normalize([tuple(r) for r in lines.collect()]) == normalize([tuple(r) for r in wide.collect()])


def test_sales_lines_repeats_rows_of_repeated_customer_keys(spark):
    facts = facts_df(spark, [fact(1, customer="C1"), fact(2, customer="C2"), fact(3, customer="CX")])
    customers = customers_df(spark, [customer("C1"), customer("C1", segment="New"), customer("C2")])
    lines = model.sales_lines(facts, products_df(spark, [product()]), customers)
    assert sorted(r["TransactionID"] for r in lines.collect()) == [1, 1, 2, 3]


def test_ordered_wide_table(spark):
    facts = facts_df(spark, [fact(3), fact(1), fact(2)])
    wide = model.sales_enriched(facts, products_df(spark, [product()]), customers_df(spark, [customer()]), ordered=True)
    assert [r["TransactionID"] for r in wide.collect()] == [1, 2, 3]


def test_collate_keys_groups_case_and_accents(spark):
    df = spark.createDataFrame([("Asia",), ("ASIA",), ("Àsia",), ("Europe",)], "region string")
    groups = collate_keys(df, ["region"]).groupBy("region").count().collect()
    assert sorted(r["count"] for r in groups) == [1, 3]


@pytest.mark.parametrize("filters", [{}, {"regions": ["Europe", "Asia"], "years": [2024]},
                                     {"segments": ["Regular"], "categories": ["Electronics"]}])
def test_star_dashboard_refresh_equals_wide_refresh(spark, data_root, filters):
    from starledger.plans import dashboard

    facts, products, customers = read_star(spark, os.path.join(data_root, "odd"))
    wide = model.sales_enriched(facts, products, customers)
    expected = dashboard.dashboard_refresh(wide, "Quarter", 10, **filters)
    got = dashboard.dashboard_refresh_star(facts, products, customers, "Quarter", 10, **filters)
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in expected.collect()])


def test_dashboard_panels_match_their_standalone_functions(spark, sf0001):
    from starledger.plans import dashboard

    wide = model.sales_enriched(*read_star(spark, sf0001))
    panels = dashboard.dashboard_panels(wide, granularity="Quarter", top_n=5, regions=["Europe"])
    state = dashboard.dashboard_filters(wide, regions=["Europe"])
    assert set(panels) == {
        "kpi_summary", "kpi_sparklines", "kpi_delta", "sales_trend", "sales_by_region", "sales_by_channel",
        "category_treemap", "segment_share", "yoy_growth_pct", "in_top_n",
    }
    expected = {
        "sales_trend": dashboard.sales_trend(state, "Quarter"),
        "in_top_n": dashboard.in_top_n(state, 5),
        "segment_share": dashboard.segment_share(state),
        "kpi_summary": dashboard.kpi_summary(state),
    }
    for name, df in expected.items():
        assert normalize([tuple(r) for r in panels[name].collect()]) == normalize([tuple(r) for r in df.collect()])
