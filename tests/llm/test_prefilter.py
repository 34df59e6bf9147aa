"""The bit table that thins rows before a join."""

from starledger.llm.prefilter import likely_in


def test_keeps_every_listed_row_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS doc_id", "id AS part", "'x' AS bits")
    keys = spark.range(0, 20_000, 7).selectExpr("nullif(id, 7) AS doc_id")
    kept = likely_in(rows, keys, "doc_id")
    assert kept.columns == rows.columns
    parts = {r["part"] for r in kept.collect()}
    assert parts >= set(range(0, 20_000, 7))
    assert len(parts) < 20_000 / 7 + 50


def test_no_keys_keep_nothing(spark):
    rows = spark.range(10).toDF("doc_id")
    assert likely_in(rows, rows.where("doc_id < 0"), "doc_id").isEmpty()
