"""Edge cases of the measures, reports, windows and checks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.functions.calendar import period_start
from starledger.plans import dashboard, model, quality, reports, warehouse

from .rows import customer, customers_df, fact, facts_df, product, products_df


def _wide(spark, facts, products=None, customers=None):
    return model.sales_enriched(
        facts_df(spark, facts),
        products_df(spark, products if products is not None else [product()]),
        customers_df(spark, customers if customers is not None else [customer()]),
    )


def test_margin_is_a_ratio_of_sums(spark):
    facts = [fact(1, "P1", price="400.00"), fact(2, "P2", price="1000.00")]
    prods = [product("P1", cost="200.00"), product("P2", cost="900.00")]
    got = dashboard.profit_margin_pct(_wide(spark, facts, prods), []).first()["MarginPct"]
    assert round(got, 2) == 21.43


def test_grand_total_proof_example(spark):
    facts = [fact(1, "P1", qty=2, price="10.00"), fact(2, "P2", qty=3, price="20.00")]
    prods = [product("P1", cost="4.00"), product("P2", cost="5.00")]
    row = quality.grand_total_proof(facts_df(spark, facts), products_df(spark, prods)).first()
    assert row["CorrectProfit"] == Decimal("57.00")
    assert row["WrongFormula_DoNotUse"] == Decimal("105.00")
    assert row["ErrorPct"] == 84.2


def test_null_cost_counts_as_zero(spark):
    facts = [fact(1, "P1", qty=2, price="9.00")]
    wide = _wide(spark, facts, [product("P1", cost=None)])
    row = wide.first()
    assert row["Profit"] == Decimal("18.00") and row["TotalCost"] == Decimal("0.00")
    assert dashboard.profit_margin_pct(wide, []).first()["MarginPct"] == 100.0


def test_orphan_product_is_kept_with_null_id_in_wide_and_own_id_in_top_products(spark):
    facts = [fact(1, "P1"), fact(2, "PX")]
    wide = _wide(spark, facts)
    assert wide.count() == 2
    assert sorted([r["ProductID"] or "-" for r in wide.collect()]) == ["-", "P1"]
    top = reports.top_products(facts_df(spark, facts), products_df(spark, [product()]), 10).collect()
    assert {r["ProductID"] for r in top} == {"P1", "PX"}
    integrity = {r["Check_Name"]: r for r in quality.join_integrity(
        facts_df(spark, facts), products_df(spark, [product()]), customers_df(spark, [customer()])
    ).collect()}
    assert integrity["Transactions with no matching Product"]["Count"] == 1
    assert integrity["Transactions with no matching Product"]["Result"] == "FAIL - check ProductID values"
    assert integrity["Transactions with no matching Customer"]["Result"] == "PASS"


def test_zero_sales_gives_null_margin(spark):
    wide = _wide(spark, [fact(1, qty=0)])
    row = dashboard.kpi_summary(wide).first()
    assert row["MarginPct"] is None and row["GrossSales"] == Decimal("0.00")


def test_null_region_is_not_the_total_row(spark):
    facts = [fact(1, region="Asia"), fact(2, region=None)]
    rows = reports.region_profit_report(facts_df(spark, facts), products_df(spark, [product()])).collect()
    assert len(rows) == 3
    assert [r["Region"] for r in rows].count("GRAND TOTAL") == 1
    assert rows[-1]["Region"] == "GRAND TOTAL" and rows[-1]["Transactions"] == 2
    rollup = reports.region_profit_rollup(facts_df(spark, facts), products_df(spark, [product()])).collect()
    assert sorted((r["Region"] or "-", r["IsTotal"]) for r in rollup) == [("-", False), ("-", True), ("Asia", False)]


def test_rollup_of_empty_facts_is_the_total_row(spark):
    rollup = reports.region_profit_rollup(facts_df(spark, []), products_df(spark, [product()])).collect()
    assert [(r["Region"], r["IsTotal"]) for r in rollup] == [(None, True)]


def test_empty_fact_gives_one_total_row(spark):
    rows = reports.region_profit_report(facts_df(spark, []), products_df(spark, [product()])).collect()
    assert len(rows) == 1
    assert rows[0]["Region"] == "GRAND TOTAL" and rows[0]["Profit"] is None and rows[0]["Transactions"] == 0


def test_top_n_keeps_ties_and_top_k_does_not(spark):
    sales = {"P1": "9.00", "P2": "7.00", "P3": "5.00", "P4": "5.00", "P5": "1.00"}
    facts = [fact(i, p, price=v) for i, (p, v) in enumerate(sales.items())]
    prods = [product(p) for p in sales]
    wide = _wide(spark, facts, prods)
    top_n = dashboard.in_top_n(wide, 3).collect()
    assert sorted(r["ProductID"] for r in top_n) == ["P1", "P2", "P3", "P4"]
    assert sorted(r["Rank"] for r in top_n) == [1, 2, 3, 3]
    top_k = reports.top_products(facts_df(spark, facts), products_df(spark, prods), 3).collect()
    assert [r["ProductID"] for r in top_k] == ["P1", "P2", "P3"]


def test_rank_follows_the_filter(spark):
    facts = [
        fact(1, "P1", region="Asia", price="100.00"),
        fact(2, "P2", region="Asia", price="10.00"),
        fact(3, "P2", region="Europe", price="50.00"),
        fact(4, "P1", region="Europe", price="5.00"),
    ]
    wide = _wide(spark, facts, [product("P1"), product("P2")])
    asia = dashboard.in_top_n(dashboard.dashboard_filters(wide, regions=["Asia"]), 3).where("Rank = 1").first()
    europe = dashboard.in_top_n(dashboard.dashboard_filters(wide, regions=["Europe"]), 3).where("Rank = 1").first()
    assert asia["ProductID"] == "P1" and europe["ProductID"] == "P2"


def test_growth_and_gaps(spark):
    yearly = {2020: "-100.00", 2021: "50.00", 2022: "0.00", 2023: "10.00"}
    facts = [fact(y, date=dt.date(y, 6, 1), price=v) for y, v in yearly.items()]
    rows = dashboard.yoy_growth_pct(_wide(spark, facts), "Year").orderBy("Period").collect()
    assert [r["GrowthPct"] for r in rows] == [None, 150.0, -100.0, None]
    gap = [fact(1, date=dt.date(2020, 6, 1), price="10.00"), fact(2, date=dt.date(2022, 6, 1), price="15.00")]
    rows = dashboard.yoy_growth_pct(_wide(spark, gap), "Year").orderBy("Period").collect()
    assert rows[1]["PrevGrossSales"] == Decimal("10.00") and rows[1]["GrowthPct"] == 50.0
    delta = dashboard.kpi_delta(_wide(spark, facts)).orderBy("Period").collect()
    assert [r["Direction"] for r in delta] == [None, "up", "down", None]


@pytest.mark.parametrize(
    "granularity,expected",
    [("Year", dt.date(2024, 1, 1)), ("Quarter", dt.date(2024, 7, 1)), ("Week", dt.date(2024, 9, 1)),
     ("year", dt.date(2024, 9, 1)), (None, dt.date(2024, 9, 1))],
)
def test_dynamic_date_units(spark, granularity, expected):
    df = spark.createDataFrame([(dt.date(2024, 9, 4),)], "d date")
    assert df.select(period_start("d", granularity).alias("p")).first()["p"] == expected


def test_calendar_names(spark):
    row = model.date_dimensions(facts_df(spark, [fact(1, date=dt.date(2024, 9, 4))])).first()
    assert (row["QuarterLabel"], row["MonthName"], row["DayOfWeek"]) == ("Q3 2024", "September", "Wednesday")
    assert (row["SaleYear"], row["SaleQuarter"], row["MonthNum"]) == (2024, 3, 9)


def test_quarter_band_edges(spark):
    facts = []
    tid = 0
    for quarter, n in zip(range(4), [189, 190, 230, 231]):
        for _ in range(n):
            tid += 1
            facts.append(fact(tid, date=dt.date(2024, 3 * quarter + 1, 1)))
    rows = quality.quarter_distribution(facts_df(spark, facts)).orderBy("SaleQuarter").collect()
    assert [r["Status"] for r in rows] == ["CHECK - outside expected range", "OK", "OK", "CHECK - outside expected range"]


def test_duplicate_product_key_is_listed(spark):
    prods = products_df(spark, [product("P1"), product("P1", name="Other"), product("P2")])
    facts = facts_df(spark, [fact(1), fact(1)])
    dups = quality.duplicate_keys({"product_catalog": (prods, "product_id"), "transaction_facts": (facts, "transaction_id")})
    assert sorted((r["TableName"], r["KeyValue"], r["Rows"]) for r in dups.collect()) == [
        ("product_catalog", "P1", 2),
        ("transaction_facts", "1", 2),
    ]
    with pytest.raises(quality.DuplicateKeysError):
        quality.require_unique_keys(dups)


def test_duplicate_dimension_row_multiplies_sales(spark):
    wide = _wide(spark, [fact(1)], [product("P1"), product("P1", name="Other")])
    assert wide.count() == 2


def test_collation_groups_case_accents_and_trailing_spaces(spark):
    regions = ["Asia", "asia", "Àsia ", " Asia", "Asia ", "", None]
    facts = facts_df(spark, [fact(i, region=r) for i, r in enumerate(regions)])
    rows = {r["Region"]: r["Transactions"] for r in reports.collated_region_sales(facts).collect()}
    assert rows == {"Asia": 3, " Asia": 1, "Asia ": 1, "": 1, None: 1}
    exact = {r["Region"] for r in reports.region_profit_rollup(facts, products_df(spark, [product()])).collect()}
    assert {"Asia", "asia"} <= exact


def test_dashboard_filters_or_within_and_across(spark):
    facts = [
        fact(1, region="Asia", date=dt.date(2023, 1, 1)),
        fact(2, region="Europe", date=dt.date(2024, 12, 31)),
        fact(3, region="Europe", date=dt.date(2025, 1, 1)),
        fact(4, region=None, date=dt.date(2024, 1, 1)),
    ]
    wide = _wide(spark, facts)
    got = dashboard.dashboard_filters(wide, years=[2023, 2024], regions=["Asia", "Europe"])
    assert sorted(r["TransactionID"] for r in got.collect()) == [1, 2]
    assert dashboard.dashboard_filters(wide).count() == 4


def test_segment_shares_add_up_to_100(spark):
    custs = [customer("C1", segment="A"), customer("C2", segment="B")]
    facts = [fact(1, customer="C1", price="30.00"), fact(2, customer="C2", price="70.00"), fact(3, customer="CX")]
    rows = dashboard.segment_share(_wide(spark, facts, customers=custs)).collect()
    assert abs(sum(r["SharePct"] for r in rows) - 100.0) < 1e-9
    assert {r["CustomerSegment"] for r in rows} == {"A", "B", None}


def test_reconcile_totals_passes_with_null_groups(spark):
    facts = [fact(1, region=None, price="1.11"), fact(2, region="Asia", price="2.22"), fact(3, region="Asia", qty=-1)]
    row = quality.reconcile_totals(facts_df(spark, facts), products_df(spark, [product()])).first()
    assert row["Difference"] == Decimal("0.00") and row["Result"] == "PASS"


def test_avg_order_value_counts_repeats_in_sales_not_orders(spark):
    row = dashboard.kpi_summary(_wide(spark, [fact(1, price="10.00"), fact(1, price="10.00")])).first()
    assert row["AvgOrderValue"] == 20.0


def test_dimension_violations_lists_each_breach(spark):
    prods = products_df(spark, [product("P" * 11, name="n" * 101), product(None)])
    custs = customers_df(spark, [customer("C1", segment="s" * 51)])
    rows = sorted(
        (r["TableName"], r["ColumnName"], -1 if r["Length"] is None else r["Length"])
        for r in quality.dimension_violations(prods, custs).collect()
    )
    assert rows == [
        ("customer_profiles", "customer_segment", 51),
        ("product_catalog", "product_id", -1),
        ("product_catalog", "product_id", 11),
        ("product_catalog", "product_name", 101),
    ]


def test_late_arrival_uses_utc_load_date(spark):
    loaded = dt.datetime(2024, 1, 9, 23, 30, tzinfo=dt.timezone.utc)
    facts = facts_df(spark, [fact(1, date=dt.date(2024, 1, 1), loaded=loaded), fact(2, date=dt.date(2024, 1, 3), loaded=loaded)])
    row = reports.late_arrival_profile(facts).first()
    assert (row["Rows"], row["LateRows"], row["MaxDelayDays"], row["LateShare"]) == (2, 1, 8, 0.5)


def test_wide_table_invariants(spark, sf0001):
    from starledger.sources.tables import read_star

    facts, products, customers = read_star(spark, sf0001)
    wide = model.sales_enriched(facts, products, customers)
    bad = wide.where(F.col("GrossSales") != F.col("Profit") + F.col("TotalCost")).count()
    assert bad == 0
    assert wide.columns[0] == "TransactionID" and len(wide.columns) == 25


def test_conform_rows_flags_each_breaking_column(spark):
    from starledger.schema import PRODUCT_LIMITS

    prods = products_df(spark, [product("P1"), product("P" * 11, category="c" * 51), product(None)])
    rows = {r["product_name"] + (r["product_id"] or "-"): r["violations"]
            for r in quality.conform_rows(prods, PRODUCT_LIMITS).collect()}
    assert rows == {"NameP1": [], "Name" + "P" * 11: ["product_category", "product_id"], "Name-": ["product_id"]}


def test_checklist_measures_a_load_against_its_own_figures(spark):
    day = dt.date(2024, 9, 4)
    facts = [fact(1, qty=2), fact(2, date=dt.date(2024, 12, 31), region="Europe"), fact(3, "PX", date=day, price="5.00")]
    tables = facts_df(spark, facts), products_df(spark, [product()]), customers_df(spark, [customer()])
    report = warehouse.validation_report(
        *tables,
        expected_counts={"transaction_facts": 3, "product_catalog": 2, "customer_profiles": 1},
        expected_range="2024-09-04 to 2024-12-31",
        quarter_band=(2, 5),
    )
    got = {(r["section"], r["item"]): (r["value"], r["expected"], r["result"]) for r in report.collect()}
    assert got["counts", "transaction_facts"] == ("3", "Expected: 3", "PASS")
    assert got["counts", "product_catalog"] == ("1", "Expected: 2", "FAIL")
    assert got["date range", "sale_date"] == ("2024-09-04 to 2024-12-31", "Expected: 2024-09-04 to 2024-12-31", "PASS")
    assert got["quarters", "2024 Q3"] == ("2", "2-5", "PASS")
    assert got["quarters", "2024 Q4"] == ("1", "2-5", "FAIL")
    assert got["domains", "Regions"][0] == "Asia | Europe"
    assert got["orphans", "Transactions with no matching Product"] == ("1", "0", "FAIL")
    assert got["orphans", "Transactions with no matching Customer"] == ("0", "0", "PASS")
    # Per row: 2 * (10 - 4) + (10 - 4) + 5 = 23; from separate sums: (25 - 8) * 4 = 68.
    assert got["grand total", "profit summed per row vs separate sums"][0] == "23.00 vs 68.00"
    assert got["regions", "Asia"][0].startswith("17.00 / 25.00 / ")
    assert got["top ten", "P1"][0] == "30.00"


def test_totals_need_a_column_to_group_by(spark):
    with pytest.raises(ValueError):
        quality.reconcile_totals(facts_df(spark, [fact(1)]), products_df(spark, [product()]), [])
