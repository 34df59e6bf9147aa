"""Builders for small hand-made star-schema tables used by the edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starledger.schema import CUSTOMER_PROFILES, PRODUCT_CATALOG, TRANSACTION_FACTS

LOADED = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def fact(
    tid,
    product="P1",
    customer="C1",
    date=dt.date(2024, 9, 4),
    qty=1,
    price="10.00",
    region="Asia",
    channel="Online",
    source="f.csv",
    loaded=LOADED,
):
    return (tid, product, customer, date, qty, Decimal(price), region, channel, source, loaded)


def product(pid="P1", name="Name", category="Cat", sub="Sub", cost="4.00"):
    return (pid, name, category, sub, None if cost is None else Decimal(cost))


def customer(cid="C1", name="Cust", segment="Regular", city="Paris", country="France"):
    return (cid, name, segment, city, country)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_FACTS)


def products_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_CATALOG)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_PROFILES)
