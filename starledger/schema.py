"""Declared schemas of the star schema and its raw deliveries.

Readers always pass an explicit ``StructType``; nothing is inferred.  Column
limits restate the warehouse DDL (VARCHAR lengths and NOT NULL rules) so that
loaders and checks can enforce what a Parquet table does not.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
"""Unit prices and costs: two decimals, never a float."""

TOTAL = T.DecimalType(38, 2)
"""Sums of money: exact, widest decimal."""

TRANSACTION_FACTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("region", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DELIVERY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_subcategory", T.StringType()),
        T.StructField("cost_price", MONEY),
    ]
)

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

CUSTOMER_JSON_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in TRANSACTION_FACTS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_CATALOG.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_PROFILES.fields]

TABLES: dict[str, T.StructType] = {
    "transaction_facts": TRANSACTION_FACTS,
    "transaction_files": DELIVERY_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "product_files": DELIVERY_LINES,
    "customer_profiles": CUSTOMER_PROFILES,
    "customer_json_files": CUSTOMER_JSON_FILES,
}

# Key column of each stored table.
TABLE_KEYS: dict[str, str] = {
    "transaction_facts": "transaction_id",
    "product_catalog": "product_id",
    "customer_profiles": "customer_id",
}

# Declared column limits of the dimension tables: (column, max characters, NOT NULL).
PRODUCT_LIMITS = [
    ("product_id", 10, True),
    ("product_name", 100, False),
    ("product_category", 50, False),
    ("product_subcategory", 50, False),
]
CUSTOMER_LIMITS = [
    ("customer_id", 10, True),
    ("customer_name", 100, False),
    ("customer_segment", 50, False),
    ("city", 100, False),
    ("country", 100, False),
]

# Header lines of the CSV deliveries (fields bind by position, the header is not read).
TRANSACTION_CSV_HEADER = "TransactionID,ProductID,CustomerID,SaleDate,Quantity,UnitPrice,Region,SalesChannel"
PRODUCT_CSV_HEADER = "ProductID,ProductName,ProductCategory,ProductSubcategory,CostPrice"

# The wide sales table: one row per fact row after the star join, in this column order.
WIDE_COLUMNS = [
    "TransactionID",
    "SaleDate",
    "SaleYear",
    "SaleQuarter",
    "QuarterLabel",
    "MonthName",
    "MonthNum",
    "DayOfWeek",
    "Region",
    "SalesChannel",
    "Quantity",
    "UnitPrice",
    "ProductID",
    "ProductName",
    "ProductCategory",
    "ProductSubcategory",
    "CostPrice",
    "CustomerID",
    "CustomerName",
    "CustomerSegment",
    "City",
    "Country",
    "GrossSales",
    "Profit",
    "TotalCost",
]

# Columns of the wide table that reveal product cost.
COST_COLUMNS = ["CostPrice", "Profit", "TotalCost"]
