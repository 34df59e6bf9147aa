"""The n-gram join and the pipeline stages against brute force on small corpora made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starledger.llm import ngram_join
from starledger.llm.components import connected_components


def grams(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus(seed: int) -> list[tuple]:
    """Texts with exact copies, near copies in chains, shared passages, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage, texts = [word() for _ in range(15)], ["", None, " ", "one", "one two", "One  two"]
    for _ in range(40):
        base = [word() for _ in range(rng.randint(5, 120))] + passage
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = word()
    texts += [texts[-1]] * 10
    return [(i, t, i % 3) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, links int"


def brute(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets, near = [grams(t) for _, t, _ in rows], {i: set() for i in range(len(rows))}
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                near[i].add(j)
                near[j].add(i)
    label = {}
    for i in range(len(rows)):
        stack = [i]
        while stack:
            if (j := stack.pop()) not in label:
                label[j] = i
                stack += near[j]
    return {i: (label[i], len(near[i])) for i in range(len(rows))}


@pytest.mark.parametrize(("seed", "block"), [(1, 512), (2, 512), (3, 2)])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = corpus(seed)
    found = ngram_join.similarity_classes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == brute(rows)


def test_one_document_of_each_class_stays(spark):
    rows = corpus(3)
    kept = ngram_join.one_of_each_class(spark.createDataFrame([*rows, rows[9], (None, "x y", 1)], SCHEMA))
    assert kept.columns == ["doc_id", "text", "links"]
    wordless = {i for i, t, _ in rows if not (t or "").strip()}
    expected = {c for c, _ in brute(rows).values()} | wordless | {None}
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join.similarity_classes(empty).count() == ngram_join.one_of_each_class(empty).count() == 0


def test_banding_reaches_the_wanted_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and 1 - (1 - 0.3**rows) ** bands <= 0.1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i % 20] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: i - (i - 1) % 20 for i in range(1, 61)}, 100: 100, 101: 100}


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001, tmp_path):
    docs, seen = spark.read.parquet(f"{sf0001}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.count()
        assert name == "tokens" or docs.columns == before
    assert seen["near_duplicates"] == seen["secrets"] <= seen["toxicity"] <= 200
    assert seen["toxicity"] > 150 and seen["tokens"] == seen["mixing"] > 0


def test_stages_take_an_empty_table(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.count() == 0
