"""Dashboard datasets: the tables behind each panel, computed from the wide table.

The order is part of the meaning: filters apply to wide rows first, then
rows are bucketed and aggregated, then table calculations (rank, lag,
percent of total) run over the aggregated groups.  Windows therefore only
ever see one row per group, never one row per transaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import period_start, period_unit
from starledger.functions.measures import growth_pct, margin_pct, money_sum, pct_of, per_count
from starledger.operators.ranking import within_rank
from starledger.plans import model
from starledger.schema import TOTAL


def _gross() -> Column:
    return money_sum(F.col("GrossSales")).alias("GrossSales")


def _profit() -> Column:
    return money_sum(F.col("Profit")).alias("Profit")


def _orders() -> Column:
    return F.count_distinct("TransactionID").alias("__orders")


def dashboard_filters(
    wide: DataFrame,
    years: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Keep wide rows that pass every given filter (OR within a list, AND across lists).

    ``None`` means the filter is absent; values match exactly and a NULL value
    never passes a given list.  Years become sale-date ranges so the predicate
    reaches the fact scan; dimension filters turn the matching left join into
    an inner join and reach the dimension scan.
    """
    conds: list[Column] = []
    if years is not None:
        ranges = [
            (F.col("SaleDate") >= F.lit(dt.date(int(y), 1, 1))) & (F.col("SaleDate") < F.lit(dt.date(int(y) + 1, 1, 1)))
            for y in sorted(set(years))
        ]
        conds.append(reduce(lambda a, b: a | b, ranges) if ranges else F.lit(False))
    for column, values in (
        ("Region", regions),
        ("SalesChannel", channels),
        ("CustomerSegment", segments),
        ("ProductCategory", categories),
    ):
        if values is not None:
            conds.append(F.col(column).isin(list(values)) if values else F.lit(False))
    if not conds:
        return wide
    return wide.where(reduce(lambda a, b: a & b, conds))


def gross_sales(wide: DataFrame, by: Sequence[str] = ("Region", "SalesChannel")) -> DataFrame:
    """Exact gross sales per distinct combination of ``by`` (empty: one total row)."""
    return wide.groupBy(*by).agg(_gross())


def profit(wide: DataFrame, by: Sequence[str] = ("SaleYear", "ProductCategory")) -> DataFrame:
    """Exact profit, summed per row after multiplying, per group of ``by``."""
    return wide.groupBy(*by).agg(_profit())


def profit_margin_pct(wide: DataFrame, by: Sequence[str] = ("CustomerSegment",)) -> DataFrame:
    """Margin percent per group: summed profit over summed gross sales."""
    g = wide.groupBy(*by).agg(_gross(), _profit())
    return g.select(*by, margin_pct().alias("MarginPct"))


def avg_order_value(wide: DataFrame, by: Sequence[str] = ("SalesChannel",)) -> DataFrame:
    """Gross sales over distinct transactions per group; repeats add to sales, not to orders."""
    g = wide.groupBy(*by).agg(_gross(), _orders())
    return g.select(*by, per_count("GrossSales", "__orders").alias("AvgOrderValue"))


def kpi_summary(wide: DataFrame) -> DataFrame:
    """One row: GrossSales, Profit, MarginPct, AvgOrderValue."""
    g = wide.agg(_gross(), _profit(), _orders())
    return g.select(
        "GrossSales",
        "Profit",
        margin_pct().alias("MarginPct"),
        per_count("GrossSales", "__orders").alias("AvgOrderValue"),
    )


# The dashboard's filters, each of which is set to one value or left open.
CUBE_FILTERS = ("SaleYear", "Region", "SalesChannel", "CustomerSegment", "ProductCategory")


def sales_cube(wide: DataFrame, filters: Sequence[str] = CUBE_FILTERS) -> DataFrame:
    """The four KPIs for every combination of filters, so that a choice of filters is one look-up.

    ``FiltersSet`` names the filters that are set; a column of an open filter is
    NULL.  Only combinations with rows are there, and always the one with all open.

    Orders are distinct transactions, which don't add up where a transaction has
    rows under several values.  Only the ids of those few are carried into the
    cube; all other transactions are counted once before it.
    """
    values = wide.groupBy("TransactionID", *filters).agg(_gross(), _profit())
    spread = F.count(F.lit(1)).over(Window.partitionBy("TransactionID")) > 1
    marked = values.withColumn("__several", F.when(spread, F.col("TransactionID")))
    alone = F.count(F.when(F.col("__several").isNull(), F.col("TransactionID"))).alias("__alone")
    summed = marked.groupBy(*filters, "__several").agg(_gross(), _profit(), alone)
    orders = F.sum("__alone") + F.count_distinct("__several")
    cube = summed.cube(*filters).agg(F.grouping_id().alias("__open"), _gross(), _profit(), orders.alias("__orders"))

    # Without any rows there would be no grand total either.
    all_open = 2 ** len(filters) - 1
    total = wide.sparkSession.range(1).select(F.lit(all_open).cast("long").alias("__open"))
    every = cube.unionByName(total, allowMissingColumns=True).groupBy("__open", *filters)
    kpis = every.agg(_gross(), _profit(), F.sum("__orders").alias("__orders"))
    bits = {name: 2 ** (len(filters) - 1 - i) for i, name in enumerate(filters)}
    names = [F.when(F.col("__open").bitwiseAND(bit) == 0, F.lit(name)) for name, bit in bits.items()]
    return kpis.select(
        F.concat_ws(",", *names).alias("FiltersSet"),
        *filters,
        "GrossSales",
        "Profit",
        margin_pct().alias("MarginPct"),
        per_count("GrossSales", "__orders").alias("AvgOrderValue"),
    )


def previous_range(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """The equally long date range that ends the day before ``first``."""
    if last < first:
        raise ValueError("the range must not end before it begins")
    before = first - dt.timedelta(days=1)
    return before - (last - first), before


def date_range_kpis(wide: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The four KPIs of a sale date range and of the equally long range before it; NULL for a range without rows.

    The two ranges touch, so one pass over the rows between them gives both.
    """
    ranges = [("current", first, last), ("previous", *previous_range(first, last))]
    spans = wide.sparkSession.createDataFrame(ranges, "Span string, FromDate date, ToDate date")
    span = F.when(F.col("SaleDate") >= F.lit(first), "current").otherwise("previous").alias("Span")
    between = wide.where(F.col("SaleDate").between(F.lit(ranges[1][1]), F.lit(last)))
    g = between.groupBy(span).agg(_gross(), _profit(), _orders())
    return spans.join(g, "Span", "left").select(
        "Span",
        "FromDate",
        "ToDate",
        "GrossSales",
        "Profit",
        margin_pct().alias("MarginPct"),
        per_count("GrossSales", "__orders").alias("AvgOrderValue"),
    )


def kpi_sparklines(wide: DataFrame, granularity: str | None = "Month") -> DataFrame:
    """The four KPIs per period (monthly by default)."""
    g = wide.groupBy(period_start("SaleDate", granularity).alias("Period")).agg(_gross(), _profit(), _orders())
    return g.select(
        "Period",
        "GrossSales",
        "Profit",
        margin_pct().alias("MarginPct"),
        per_count("GrossSales", "__orders").alias("AvgOrderValue"),
    )


def sales_trend(wide: DataFrame, granularity: str | None = "Month") -> DataFrame:
    """GrossSales, Profit and MarginPct per year, quarter or month."""
    g = wide.groupBy(period_start("SaleDate", granularity).alias("Period")).agg(_gross(), _profit())
    return g.select("Period", "GrossSales", "Profit", margin_pct().alias("MarginPct"))


def sales_by_region(wide: DataFrame, stack_by: str = "SalesChannel") -> DataFrame:
    """Gross sales per (Region, stack value), for a stacked bar."""
    return wide.groupBy("Region", stack_by).agg(_gross())


def sales_by_channel(wide: DataFrame) -> DataFrame:
    """Gross sales and margin per sales channel."""
    g = wide.groupBy("SalesChannel").agg(_gross(), _profit())
    return g.select("SalesChannel", "GrossSales", margin_pct().alias("MarginPct"))


def category_treemap(wide: DataFrame, levels: Sequence[str] = ("ProductCategory",)) -> DataFrame:
    """Gross sales (tile size) and margin (tile colour) per category, or per deeper levels."""
    g = wide.groupBy(*levels).agg(_gross(), _profit())
    return g.select(*levels, "GrossSales", margin_pct().alias("MarginPct"))


def segment_share(wide: DataFrame) -> DataFrame:
    """Each segment's share of filtered gross sales, with its margin.

    The total is a window over the few segment rows, so shares add up to 100.
    """
    g = wide.groupBy("CustomerSegment").agg(_gross(), _profit())
    total = F.sum("GrossSales").over(Window.partitionBy())
    return g.select(
        "CustomerSegment",
        "GrossSales",
        pct_of("GrossSales", total).alias("SharePct"),
        margin_pct().alias("MarginPct"),
    )


def yoy_growth_pct(wide: DataFrame, granularity: str | None = "Year", by: Sequence[str] = ()) -> DataFrame:
    """Growth of gross sales against the previous period that has sales (gaps are skipped).

    The previous period is the preceding aggregated row, within each ``by`` group.
    """
    g = wide.groupBy(*by, period_start("SaleDate", granularity).alias("Period")).agg(_gross())
    w = Window.partitionBy(*by).orderBy("Period")
    g = g.withColumn("PrevGrossSales", F.lag("GrossSales", 1).over(w))
    return g.select(*by, "Period", "GrossSales", "PrevGrossSales", growth_pct("GrossSales", "PrevGrossSales").alias("GrowthPct"))


def kpi_delta(wide: DataFrame) -> DataFrame:
    """Yearly gross sales growth and its direction for the sales KPI card."""
    g = yoy_growth_pct(wide, "Year")
    direction = (
        F.when(F.col("GrowthPct") > 0, "up").when(F.col("GrowthPct") < 0, "down").when(F.col("GrowthPct") == 0, "flat")
    )
    return g.select("Period", "GrossSales", "GrowthPct", direction.alias("Direction"))


def in_top_n(wide: DataFrame, n: int = 10) -> DataFrame:
    """Products ranked within the top n by gross sales after the filters, ties included.

    Products are the wide table's ProductID values, so all orphans form one
    NULL product.
    """
    if not 1 <= n:
        raise ValueError("n must be positive")
    g = wide.groupBy("ProductID").agg(_gross())
    ranked = within_rank(g, n, "GrossSales", "Rank")
    return ranked.select("ProductID", "GrossSales", F.col("Rank").cast("int"), F.lit(True).alias("InTopN"))


def country_margin(wide: DataFrame) -> DataFrame:
    """Gross sales, profit, margin and active customers per customer country."""
    g = wide.groupBy("Country").agg(_gross(), _profit(), F.count_distinct("CustomerID").alias("Customers"))
    return g.select("Country", "GrossSales", "Profit", margin_pct().alias("MarginPct"), "Customers")


def weekday_sales(wide: DataFrame) -> DataFrame:
    """Gross sales, lines and average order value per weekday name."""
    g = wide.groupBy("DayOfWeek").agg(_gross(), F.count(F.lit(1)).alias("Lines"), _orders())
    return g.select("DayOfWeek", "GrossSales", "Lines", per_count("GrossSales", "__orders").alias("AvgOrderValue"))


def segment_quarter_trend(wide: DataFrame) -> DataFrame:
    """Quarterly gross sales and margin per customer segment."""
    g = wide.groupBy("CustomerSegment", "SaleYear", "SaleQuarter").agg(_gross(), _profit())
    return g.select("CustomerSegment", "SaleYear", "SaleQuarter", "GrossSales", margin_pct().alias("MarginPct"))


def channel_region_growth(wide: DataFrame) -> DataFrame:
    """Year-over-year gross sales growth per (Region, SalesChannel)."""
    g = wide.groupBy("Region", "SalesChannel", "SaleYear").agg(_gross())
    w = Window.partitionBy("Region", "SalesChannel").orderBy("SaleYear")
    g = g.withColumn("PrevGrossSales", F.lag("GrossSales", 1).over(w))
    return g.select(
        "Region",
        "SalesChannel",
        "SaleYear",
        "GrossSales",
        "PrevGrossSales",
        growth_pct("GrossSales", "PrevGrossSales").alias("GrowthPct"),
    )


def subcategory_drilldown(wide: DataFrame) -> DataFrame:
    """Gross sales, margin and product count per (category, subcategory) pair."""
    g = wide.groupBy("ProductCategory", "ProductSubcategory").agg(
        _gross(), _profit(), F.count_distinct("ProductID").alias("Products")
    )
    return g.select(
        "ProductCategory", "ProductSubcategory", "GrossSales", margin_pct().alias("MarginPct"), "Products"
    )


# Columns of the long-format table that gathers every panel of one dashboard state.
PANEL_COLUMNS = [
    ("Panel", "string"),
    ("Period", "date"),
    ("Dimension1", "string"),
    ("Dimension2", "string"),
    ("GrossSales", "decimal(38,2)"),
    ("Profit", "decimal(38,2)"),
    ("MarginPct", "double"),
    ("AvgOrderValue", "double"),
    ("SharePct", "double"),
    ("GrowthPct", "double"),
    ("Rank", "int"),
]


def dashboard_panels(
    wide: DataFrame,
    granularity: str | None = "Month",
    top_n: int = 10,
    stack_by: str = "SalesChannel",
    **filters,
) -> dict[str, DataFrame]:
    """Every panel dataset of one dashboard state, keyed by panel name.

    Filters apply once, to the wide rows, before any panel aggregates.
    """
    w = dashboard_filters(wide, **filters)
    return {
        "kpi_summary": kpi_summary(w),
        "kpi_sparklines": kpi_sparklines(w, "Month"),
        "kpi_delta": kpi_delta(w),
        "sales_trend": sales_trend(w, granularity),
        "sales_by_region": sales_by_region(w, stack_by),
        "sales_by_channel": sales_by_channel(w),
        "category_treemap": category_treemap(w),
        "segment_share": segment_share(w),
        "yoy_growth_pct": yoy_growth_pct(w, granularity),
        "in_top_n": in_top_n(w, top_n),
    }


def _as_panel_rows(name: str, df: DataFrame, period: str | None, dims: Sequence[str]) -> DataFrame:
    exprs = {"Panel": F.lit(name), "Period": F.col(period) if period else F.lit(None)}
    for i, label in enumerate(("Dimension1", "Dimension2")):
        exprs[label] = F.col(dims[i]).cast("string") if i < len(dims) else F.lit(None)
    for column, _ in PANEL_COLUMNS[4:]:
        exprs[column] = F.col(column) if column in df.columns else F.lit(None)
    return df.select(*[exprs[c].cast(t).alias(c) for c, t in PANEL_COLUMNS])


def dashboard_refresh(wide: DataFrame, granularity: str | None = "Month", top_n: int = 10, **filters) -> DataFrame:
    """All panels of one dashboard state as one long table, one row per panel row.

    Filters apply once, to the wide rows, before any panel aggregates.
    """
    w = dashboard_filters(wide, **filters)
    return _panels(w, w, granularity, top_n)


def dashboard_refresh_star(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    granularity: str | None = "Month",
    top_n: int = 10,
    **filters,
) -> DataFrame:
    """``dashboard_refresh`` over the star tables, joining customers only where needed.

    Without a segment filter, only the segment panel shows a customer
    attribute: every other panel reads the customer-free wide rows (see
    ``model.sales_lines``) and the segment panel reads sales pre-aggregated per
    customer (see ``model.customer_sales``), both under the same filters, so
    no step joins every fact row to the customer dimension.
    """
    if filters.get("segments") is not None:
        return dashboard_refresh(model.sales_enriched(facts, products, customers), granularity, top_n, **filters)
    rest = {k: v for k, v in filters.items() if k != "segments"}
    w = dashboard_filters(model.sales_lines(facts, products, customers), **rest)
    by_customer = model.customer_sales(facts, products, customers, line_filter=lambda lines: dashboard_filters(lines, **rest))
    return _panels(w, by_customer, granularity, top_n)


def _panels(w: DataFrame, segment_rows: DataFrame, granularity: str | None, top_n: int) -> DataFrame:
    """The panel rows from filtered wide rows ``w`` and rows carrying CustomerSegment.

    The additive panels (trend, growth, region, channel, category)
    re-aggregate one small pre-aggregate per (month, region, channel,
    category), whose shuffle Spark runs once and reuses.  Distinct-order
    counts do not add up across groups, so the KPI and sparkline rows come
    from one grouping-set aggregate (per month and overall), and the top-N
    ranking from one aggregate per product.
    """
    month = F.trunc("SaleDate", "month")
    fine = w.groupBy(month.alias("__month"), "Region", "SalesChannel", "ProductCategory").agg(_gross(), _profit())

    def sums(*keys):
        return fine.groupBy(*keys).agg(
            F.sum("GrossSales").cast(TOTAL).alias("GrossSales"), F.sum("Profit").cast(TOTAL).alias("Profit")
        )

    kpis = w.groupingSets([[month], []], month.alias("Period")).agg(
        _gross(), _profit(), _orders(), F.grouping_id().alias("__gid")
    )
    kpis = kpis.select(
        "__gid",
        "Period",
        "GrossSales",
        "Profit",
        margin_pct().alias("MarginPct"),
        per_count("GrossSales", "__orders").alias("AvgOrderValue"),
    )
    lag_w = Window.orderBy("Period")

    def growth(df):
        return df.withColumn("__prev", F.lag("GrossSales", 1).over(lag_w)).select(
            "Period", "GrossSales", growth_pct("GrossSales", "__prev").alias("GrowthPct")
        )

    period = F.trunc("__month", period_unit(granularity)).alias("Period")
    by_period = sums(period)
    by_year = sums(F.trunc("__month", "year").alias("Period"))
    with_margin = [F.col("GrossSales"), margin_pct().alias("MarginPct")]
    seg = segment_share(segment_rows)
    top = within_rank(w.groupBy("ProductID").agg(_gross()), top_n, "GrossSales", "Rank")
    parts = [
        _as_panel_rows("kpi_summary", kpis.where("__gid = 1"), None, []),
        _as_panel_rows("kpi_sparklines", kpis.where("__gid = 0"), "Period", []),
        _as_panel_rows("kpi_delta", growth(by_year), "Period", []),
        _as_panel_rows("sales_trend", by_period.select("Period", "Profit", *with_margin), "Period", []),
        _as_panel_rows("sales_by_region", sums("Region", "SalesChannel"), None, ["Region", "SalesChannel"]),
        _as_panel_rows(
            "sales_by_channel", sums("SalesChannel").select("SalesChannel", *with_margin), None, ["SalesChannel"]
        ),
        _as_panel_rows(
            "category_treemap", sums("ProductCategory").select("ProductCategory", *with_margin), None, ["ProductCategory"]
        ),
        _as_panel_rows("segment_share", seg, None, ["CustomerSegment"]),
        _as_panel_rows("yoy_growth_pct", growth(by_period), "Period", []),
        _as_panel_rows("in_top_n", top, None, ["ProductID"]),
    ]
    return reduce(DataFrame.unionByName, parts)
