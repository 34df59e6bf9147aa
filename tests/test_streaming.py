"""Streaming jobs end equal to their batch versions, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starledger.plans import warehouse
from starledger.sources.tables import read_customers, read_facts, read_products, read_table
from starledger.streaming import facts as fact_streams

from .compare import normalize

UTC = dt.timezone.utc
CUTS = [dt.datetime(2022, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)]


def _slices(df, column):
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(column) >= F.lit(lo)
        if hi is not None:
            cond &= F.col(column) < F.lit(hi)
        yield df.where(cond)


def _multiset(df):
    return normalize([tuple(r) for r in df.collect()])


def _stream_facts(spark, facts, tmp_path, build):
    source, checkpoint, target = (str(tmp_path / n) for n in ("source", "checkpoint", "result"))
    for part in _slices(facts, "loaded_at"):
        part.write.mode("append").parquet(source)
        fact_streams.run_aggregate(build(fact_streams.read_fact_stream(spark, source)), checkpoint, target)
    return fact_streams.read_result(spark, target)


def test_stream_daily_sales_equals_batch(spark, sf0001, tmp_path):
    facts, products = read_facts(spark, sf0001), read_products(spark, sf0001)
    got = _stream_facts(spark, facts, tmp_path, lambda s: fact_streams.daily_sales(s, products))
    assert _multiset(got) == _multiset(fact_streams.daily_sales(facts, products))


def test_stream_region_channel_totals_equals_batch(spark, sf0001, tmp_path):
    facts = read_facts(spark, sf0001)
    got = _stream_facts(spark, facts, tmp_path, fact_streams.region_channel_totals)
    assert _multiset(got) == _multiset(fact_streams.region_channel_totals(facts))


def test_stream_join_integrity_totals_match_orphan_counts(spark, sf0001, tmp_path):
    facts, products, customers = read_facts(spark, sf0001), read_products(spark, sf0001), read_customers(spark, sf0001)
    keys = str(tmp_path / "keys")
    got = _stream_facts(spark, facts, tmp_path, lambda s: fact_streams.load_day_integrity(s, products, customers, keys))
    totals = got.agg(F.sum("Lines"), F.sum("OrphanProducts"), F.sum("OrphanCustomers")).first()
    orphans_p = facts.join(products, "product_id", "left_anti").count()
    orphans_c = facts.join(customers, "customer_id", "left_anti").count()
    assert tuple(totals) == (facts.count(), orphans_p, orphans_c)


def _land_csv(pdf: pd.DataFrame, folder) -> None:
    folder.mkdir(exist_ok=True)
    for name, lines in pdf.sort_values("line_no").groupby("file_name"):
        path = folder / name
        path.write_text("\n".join(lines["line"]), encoding="utf-8", newline="")
        ns = pd.Timestamp(lines["received_at"].iloc[0]).value
        os.utime(path, ns=(ns, ns))
