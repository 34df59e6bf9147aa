"""Data-quality checks run after each load.

Each check is a small DataFrame computed by one aggregate plan over the
loaded tables.  Expected values are arguments, not constants, so the same
checks serve any load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.measures import line_profit, money_sum, round_half_up
from starledger.operators.joins import orphan_keys
from starledger.plans.model import join_products
from starledger.plans.reports import sorted_distinct_list
from starledger.schema import CUSTOMER_LIMITS, PRODUCT_LIMITS, TOTAL

# Default expected row counts of the three tables: the figures of the standard
# 5,000-transaction load.  Pass the figures of the load being checked.
DEFAULT_EXPECTED_COUNTS = {"transaction_facts": 5000, "product_catalog": 20, "customer_profiles": 120}

# Default expected sale-date coverage of a load.
DEFAULT_EXPECTED_RANGE = "2020-01-01 to 2025-12-31"

# Default fewest and most rows of a quarter in that load.
DEFAULT_QUARTER_BAND = (190, 230)

QUARTER_OK = "OK"
QUARTER_CHECK = "CHECK - outside expected range"


def row_counts(tables: dict[str, DataFrame], expected: dict[str, int] | None = None) -> DataFrame:
    """One row per table: TableName, RowCount (repeats included), Expected ('Expected: N')."""
    expected = {**DEFAULT_EXPECTED_COUNTS, **(expected or {})}
    parts = [
        df.agg(
            F.lit(name).alias("TableName"),
            F.count(F.lit(1)).alias("RowCount"),
            F.lit(f"Expected: {expected[name]}").alias("Expected"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def date_range_check(facts: DataFrame, expected: str = DEFAULT_EXPECTED_RANGE) -> DataFrame:
    """Earliest and latest sale date, span in days (not inclusive) and calendar years covered."""
    g = facts.agg(
        F.min("sale_date").alias("EarliestDate"),
        F.max("sale_date").alias("LatestDate"),
        F.count_distinct(F.year("sale_date")).alias("YearsCovered"),
    )
    return g.select(
        "EarliestDate",
        "LatestDate",
        F.datediff("LatestDate", "EarliestDate").alias("SpanDays"),
        "YearsCovered",
        F.lit(f"Expected: {expected}").alias("Expected"),
    )


def quarter_distribution(
    facts: DataFrame, lo: int = DEFAULT_QUARTER_BAND[0], hi: int = DEFAULT_QUARTER_BAND[1]
) -> DataFrame:
    """Rows per (year, quarter) with rows; 'OK' inside the inclusive band [lo, hi]."""
    g = facts.groupBy(F.year("sale_date").alias("SaleYear"), F.quarter("sale_date").alias("SaleQuarter")).agg(
        F.count(F.lit(1)).alias("Rows")
    )
    status = F.when(F.col("Rows").between(lo, hi), QUARTER_OK).otherwise(QUARTER_CHECK)
    return g.withColumn("Status", status).orderBy("SaleYear", "SaleQuarter")


def dimension_values(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sorted distinct values of region, channel, segment and category, joined by ' | '."""
    parts = [
        facts.agg(F.lit("Regions").alias("Dimension"), sorted_distinct_list("region", " | ").alias("Values")),
        facts.agg(F.lit("Channels").alias("Dimension"), sorted_distinct_list("sales_channel", " | ").alias("Values")),
        customers.agg(
            F.lit("Segments").alias("Dimension"), sorted_distinct_list("customer_segment", " | ").alias("Values")
        ),
        products.agg(
            F.lit("Categories").alias("Dimension"), sorted_distinct_list("product_category", " | ").alias("Values")
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


PRODUCT_CHECK = "Transactions with no matching Product"
CUSTOMER_CHECK = "Transactions with no matching Customer"


def join_integrity(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orphan counts for product and customer keys, PASS at 0 and FAIL otherwise.

    Each count sums the fact rows of the key values that match no dimension
    row; keys are counted before they meet the dimension, so the facts are
    never shuffled for the check.
    """

    def orphan_rows(dim, key, check, key_label):
        counted = orphan_keys(facts, dim, key).agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("Count"))
        return counted.select(F.lit(check).alias("Check_Name"), "Count", F.lit(key_label).alias("k"))

    rows = orphan_rows(products, "product_id", PRODUCT_CHECK, "ProductID").unionByName(
        orphan_rows(customers, "customer_id", CUSTOMER_CHECK, "CustomerID")
    )
    result = F.when(F.col("Count") == 0, "PASS").otherwise(F.concat(F.lit("FAIL - check "), F.col("k"), F.lit(" values")))
    return rows.select("Check_Name", F.col("Count").cast("bigint").alias("Count"), result.alias("Result"))


def grand_total_proof(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Correct profit (summed per row) against the wrong formula built from separate sums.

    Wrong = (sum of prices - sum of costs) * sum of quantities.  ErrorPct =
    |wrong - correct| / correct * 100 from the unrounded values, the divisor
    keeping its sign, rounded to 1 place; NULL when correct is 0.
    """
    j = join_products(facts, products)
    cost = F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)"))
    s = j.agg(
        money_sum(line_profit("quantity", "unit_price", "cost_price")).alias("correct"),
        F.sum("unit_price").alias("sp"),
        F.sum(cost).alias("sc"),
        F.sum("quantity").alias("sq"),
    )
    wrong = ((F.col("sp") - F.col("sc")) * F.col("sq").cast("decimal(20,0)")).cast(TOTAL)
    s = s.withColumn("wrong", wrong)
    err = F.when(
        F.col("correct") != 0,
        F.abs(F.col("wrong") - F.col("correct")).cast("double") / F.col("correct").cast("double") * F.lit(100.0),
    )
    return s.select(
        round_half_up("correct", 2).cast(TOTAL).alias("CorrectProfit"),
        round_half_up("wrong", 2).cast(TOTAL).alias("WrongFormula_DoNotUse"),
        F.round(err, 1).alias("ErrorPct"),
    )


def reconcile_totals(facts: DataFrame, products: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Sum of per-group profit against the independently computed grand total.

    One grouping-set aggregate computes the groups and the grand total side by
    side (each row feeds both), so there is one scan and no join.
    """
    by = list(by)
    if not by:
        raise ValueError("name at least one column to group by")
    j = join_products(facts, products)
    g = j.groupingSets([by, []], *by).agg(
        money_sum(line_profit("quantity", "unit_price", "cost_price")).alias("p"), F.grouping_id().alias("gid")
    )
    s = g.agg(
        F.sum(F.when(F.col("gid") == 0, F.col("p"))).cast(TOTAL).alias("SumOfGroups"),
        F.max(F.when(F.col("gid") != 0, F.col("p"))).cast(TOTAL).alias("GrandTotal"),
    )
    diff = (F.col("SumOfGroups") - F.col("GrandTotal")).cast(TOTAL)
    ok = (diff == 0) | (F.col("SumOfGroups").isNull() & F.col("GrandTotal").isNull())
    return s.select(
        "SumOfGroups",
        "GrandTotal",
        diff.alias("Difference"),
        F.when(ok, "PASS").otherwise("FAIL").alias("Result"),
    )


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row: TableName, KeyValue (as text), Rows.

    ``tables`` maps a table name to (DataFrame, key column).
    """
    parts = [
        df.groupBy(F.col(key).cast("string").alias("KeyValue"))
        .agg(F.count(F.lit(1)).alias("Rows"))
        .where(F.col("Rows") > 1)
        .select(F.lit(name).alias("TableName"), "KeyValue", "Rows")
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class DuplicateKeysError(RuntimeError):
    """Raised when a table about to be published holds repeated keys."""


def require_unique_keys(dups: DataFrame) -> None:
    """Fail the publishing step when ``duplicate_keys`` returned any row."""
    found = dups.limit(5).collect()
    if found:
        shown = ", ".join(f"{r['TableName']}:{r['KeyValue']} x{r['Rows']}" for r in found)
        raise DuplicateKeysError(f"repeated keys must be fixed before publishing: {shown}")


def _limit_breaches(df: DataFrame, table: str, key: str, limits) -> DataFrame:
    checks = []
    for column, max_chars, not_null in limits:
        value = F.col(column)
        broken = F.char_length(value) > max_chars
        if not_null:
            broken = value.isNull() | broken
        checks.append(
            F.when(
                broken,
                F.struct(F.lit(column).alias("ColumnName"), F.char_length(value).cast("int").alias("Length")),
            )
        )
    exploded = df.select(F.col(key).alias("KeyValue"), F.explode(F.array_compact(F.array(*checks))).alias("b"))
    return exploded.select(F.lit(table).alias("TableName"), "KeyValue", "b.ColumnName", "b.Length")


def conform_rows(df: DataFrame, limits) -> DataFrame:
    """``df`` with ``violations``: the sorted names of columns breaking their NOT NULL or length limit.

    ``limits`` lists (column, max characters, NOT NULL), as declared for the
    table (see ``starledger.schema``); a row without breaches gets an empty
    array, so ``size(violations) = 0`` selects the conforming rows.
    """
    checks = []
    for column, max_chars, not_null in limits:
        value = F.col(column)
        broken = F.coalesce(F.char_length(value) > max_chars, F.lit(False))
        if not_null:
            broken = value.isNull() | broken
        checks.append(F.when(broken, F.lit(column)))
    return df.withColumn("violations", F.array_sort(F.array_compact(F.array(*checks))))


def dimension_violations(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every breach of the declared NOT NULL and length limits in the dimension tables.

    One row per (table, row, broken column); repeated rows each report.
    """
    return _limit_breaches(products, "product_catalog", "product_id", PRODUCT_LIMITS).unionByName(
        _limit_breaches(customers, "customer_profiles", "customer_id", CUSTOMER_LIMITS)
    )


def column_statistics(df: DataFrame, table: str) -> DataFrame:
    """Per column: row_count, null_count, distinct_count (exact) and max_length for strings.

    Plain counts and lengths come from one aggregate and the exact distinct
    counts from another: mixing both kinds in one aggregate makes Spark expand
    every row for the plain aggregates as well, which costs more than a
    second pass.  Each aggregate's one row is unpivoted with ``inline`` and
    the per-column rows are merged by column name.
    """
    fields = df.schema.fields

    def is_text(f) -> bool:
        return isinstance(f.dataType, T.StringType)

    plain_aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        plain_aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if is_text(f):
            plain_aggs.append(F.max(F.char_length(f.name)).cast("int").alias(f"l_{f.name}"))
    plain = df.agg(*plain_aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("__rows").alias("row_count"),
                        F.col(f"n_{f.name}").alias("null_count"),
                        F.lit(None).cast("bigint").alias("distinct_count"),
                        (F.col(f"l_{f.name}") if is_text(f) else F.lit(None).cast("int")).alias("max_length"),
                    )
                    for f in fields
                ]
            )
        )
    )
    distinct = df.agg(*[F.count_distinct(f.name).alias(f"d_{f.name}") for f in fields]).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(None).cast("bigint").alias("row_count"),
                        F.lit(None).cast("bigint").alias("null_count"),
                        F.col(f"d_{f.name}").alias("distinct_count"),
                        F.lit(None).cast("int").alias("max_length"),
                    )
                    for f in fields
                ]
            )
        )
    )
    merged = plain.unionByName(distinct).groupBy("column_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("null_count").alias("null_count"),
        F.max("distinct_count").alias("distinct_count"),
        F.max("max_length").alias("max_length"),
    )
    return merged.select(
        F.lit(table).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count", "max_length"
    )


# What a load is expected to hold, by check: the figures of the standard
# 5,000-transaction load.  Pass the figures of the load being checked.
EXPECTED_LOAD = {
    "transactions": 5000,
    "products": 20,
    "customers": 120,
    "earliest_date": "2020-01-01",
    "latest_date": "2025-12-31",
    "quarters_in_band": 24,
    "regions": 3,
    "channels": 3,
    "segments": 3,
    "countries": 6,
    "unmatched_products": 0,
    "unmatched_customers": 0,
    "repeated_keys": 0,
}


def load_checks(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    expected: dict[str, int | str] | None = None,
    quarter_band: tuple[int, int] = DEFAULT_QUARTER_BAND,
) -> DataFrame:
    """One row per check of a load: CheckName, Expected, Actual (both as text) and Result, PASS when they are equal.

    ``expected`` replaces single figures of ``EXPECTED_LOAD``.  The facts are
    first counted by quarter, region and channel, and those few rows answer all
    checks of counts, dates, quarters and labels.
    """
    wanted = {**EXPECTED_LOAD, **(expected or {})}
    if unknown := set(wanted) - set(EXPECTED_LOAD):
        raise ValueError(f"no such check: {', '.join(sorted(unknown))}")
    quarter = F.trunc("sale_date", "quarter").alias("quarter")
    counted = facts.groupBy(quarter, "region", "sales_channel").agg(
        F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    by_quarter = counted.groupBy("quarter").agg(F.sum("n").alias("n"))

    def found(df: DataFrame, **figures: Column) -> DataFrame:
        row = df.agg(*[value.cast("string").alias(name) for name, value in figures.items()])
        pairs = [F.struct(F.lit(name).alias("CheckName"), F.col(name).alias("Actual")) for name in figures]
        return row.select(F.inline(F.array(*pairs)))

    def unmatched(dim: DataFrame, key: str) -> DataFrame:
        return found(orphan_keys(facts, dim, key), **{f"unmatched_{key[:-3]}s": F.coalesce(F.sum("__rows"), F.lit(0))})

    repeated = duplicate_keys(
        {
            "transaction_facts": (facts, "transaction_id"),
            "product_catalog": (products, "product_id"),
            "customer_profiles": (customers, "customer_id"),
        }
    )
    parts = [
        found(
            counted,
            transactions=F.coalesce(F.sum("n"), F.lit(0)),
            earliest_date=F.min("first"),
            latest_date=F.max("last"),
            regions=F.count_distinct("region"),
            channels=F.count_distinct("sales_channel"),
        ),
        found(by_quarter, quarters_in_band=F.count(F.when(F.col("n").between(*quarter_band), 1))),
        found(products, products=F.count(F.lit(1))),
        found(customers, customers=F.count(F.lit(1))),
        found(customers, segments=F.count_distinct("customer_segment"), countries=F.count_distinct("country")),
        unmatched(products, "product_id"),
        unmatched(customers, "customer_id"),
        found(repeated, repeated_keys=F.count(F.lit(1))),
    ]
    figures = F.create_map(*[F.lit(str(x)) for pair in wanted.items() for x in pair])
    checks = reduce(DataFrame.unionByName, parts).withColumn("Expected", F.element_at(figures, F.col("CheckName")))
    result = F.when(F.col("Expected").eqNullSafe(F.col("Actual")), "PASS").otherwise("FAIL").alias("Result")
    return checks.select("CheckName", "Expected", "Actual", result)
