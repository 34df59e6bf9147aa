"""Language and toxicity models: gradients, held-out accuracy, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starledger.llm import language, toxicity
from starledger.llm.sampling import bounded_sample, held_out


def test_gradients_match_differences():
    model = language.LanguageModel.random(["a", "b"], hidden=3, seed=2)
    words, labels = [b"hello", b"to", b"x"], np.array([0, 1, 1])
    _, slopes = model.gradients(words, labels)
    for weight, slope in zip(model.weights(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, losses = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = value + step
            losses.append(model.gradients(words, labels)[0])
        weight[at] = value
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 1e-3


def test_language_of_documents_left_out_of_the_fit(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_language_model(docs)
    labelled = docs.where(held_out(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = labelled.select("lang", language.language_of(F.col("text"), model)["lang_pred"].alias("found")).collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["found"] for r in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("x" * 40_000,)], "text string")
    result = [r[0] for r in odd.select(language.language_of(F.col("text"), model)).collect()]
    assert [r["lang_pred"] for r in result[:3]] == ["und"] * 3
    assert result[3]["lang_pred"] in model.languages and 0 <= result[3]["score"] <= 1


def test_scripts_without_spaces_are_learned_beyond_their_opening():
    # Made-up passages: both languages open alike and differ only after that.
    rng = np.random.default_rng(3)
    letters = {"ja": "のにはをたがでてとしれさある", "zh": "的一是不了人我在有他这中大来"}
    passage = lambda lang: "二〇二四年度報告" + "".join(rng.choice(list(letters[lang]), 60))
    model = language.train([(passage(lang), lang) for lang in letters for _ in range(40)], steps=150)
    unseen = [(passage(lang), lang) for lang in letters for _ in range(20)]
    assert [lang for lang, _ in language.predict(model, [text for text, _ in unseen])] == [lang for _, lang in unseen]
    word = "aé漢😀" * 30
    cut = language.pieces(word.encode())
    assert "".join(piece.decode() for piece in cut) == word and max(map(len, cut)) <= language.WORD_BYTES


def test_texts_are_learned_beyond_a_common_notice(spark):
    # Made-up documents: an English notice of 700 characters opens every one.
    rng = np.random.default_rng(4)
    notice = ("This notice applies to all readers of the page. " * 15)[:700]
    words = {"de": "und nicht werden zwischen über möglich".split(), "fi": "että hän kuitenkin tämä yksi mukaan".split()}
    body = lambda lang: " ".join(rng.choice(words[lang], 200))
    rows = [(i, f"{notice} {body(lang)}", lang) for i, lang in enumerate(["de", "fi"] * 40)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [lang for lang, _ in language.predict(model, [body("de"), body("fi")])] == ["de", "fi"]


def test_no_labels_give_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert model is None
    assert docs.select(language.language_of(F.col("text"), model)["lang_pred"]).first()[0] == "und"


def test_toxicity_of_documents_left_out_of_the_fit(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.fit_toxicity_model(docs, labels)
    rows = docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    scored = [(r["toxic"], r["s"]) for r in rows.select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert np.mean([s >= 0.3 for y, s in scored if y == 1]) > 0.85
    assert np.mean([s >= 0.3 for y, s in scored if y == 0]) < 0.02


def test_clause_grammar_weighs_context():
    model = toxicity.ToxicityModel({"moron ": 1.0})
    plain, denied = model.total("the moron left."), model.total("he is not a moron.")
    quoted, aimed = model.total("she said moron."), model.total("you are a moron.")
    assert denied < plain < aimed and quoted < plain
    assert model.total("i will kill you.") > 0 == model.total("kill the process.")
    assert model.total(None) == model.total("") == model.total("moronic") == 0
    # The clause is read whole, however far its words are apart.
    assert model.total("you " + "really " * 20_000 + "moron") == 1.5
    assert model.total("x" * 50_000 + " moron") == 1 and model.total("moron, " * 3) == 3


def test_model_without_labels_scores_low(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert docs.select(toxicity.toxicity_score(F.col("text"), model)).first()[0] < 0.3


def test_every_label_is_sampled(spark):
    rows = spark.range(3000).withColumn("label", F.concat(F.lit("x-"), F.col("id") % 700))
    sample = bounded_sample(rows, "id", "label", 2).groupBy("label").count().collect()
    assert len(sample) == 700 and {r["count"] for r in sample} == {2}


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(5000).withColumn("label", F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 == 0, None).otherwise("common"))
    sample = {(r["id"], r["label"]) for r in bounded_sample(rows, "id", "label", 30).collect()}
    assert sample == {(r["id"], r["label"]) for r in bounded_sample(rows.repartition(5), "id", "label", 30).collect()}
    assert sorted(label for _, label in sample) == ["common"] * 30 + ["rare"] * 30
