"""Corrects misspelt labels to the values declared for them."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The declared values of each label column.
DECLARED = {
    "region": ["North America", "Europe", "Asia"],
    "sales_channel": ["Online", "Retail Store", "Partner"],
    "customer_segment": ["High-Value", "Regular", "New"],
}


def spelling_key(value: Column) -> Column:
    """``value`` without white space of any kind and hyphens, A to Z in lower case."""
    return F.translate(F.regexp_replace(value, r"(?U)[\s-]", ""), string.ascii_uppercase, string.ascii_lowercase)


def declared_value(value: Column, declared: Sequence[str]) -> Column:
    """The declared value that ``value`` stands for, or NULL when it stands for none."""
    key, found = spelling_key(value), F.lit(None).cast("string")
    for label in declared:
        found = F.when(key == spelling_key(F.lit(label)), label).otherwise(found)
    return found


def standardized(column: str) -> Column:
    """The column with misspelt values corrected; everything else stays as it is."""
    return F.coalesce(declared_value(F.col(column), DECLARED[column]), F.col(column)).alias(column)
