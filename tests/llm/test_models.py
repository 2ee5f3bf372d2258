"""Trained operators: exact parts against direct counts, the rest by held-out accuracy on the test tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.llm import language_mixture, ordinal_quality, toxicity
from tessera.llm.samples import bounded_sample


def test_languages_of_mixed_and_empty_texts(spark):
    words = {"en": "the and with from this that have which would there", "de": "der und nicht auch sich eine werden durch über"}
    train = spark.createDataFrame([(i, words[lang], lang) for i in range(20) for lang in words], "doc_id long, text string, lang string")
    model = language_mixture.train(train)
    texts = ["would have this", "nicht über eine", f"{words['en']} {words['de']} " * 5, None, "", "123 !?", "x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in language_mixture.language_mixtures(docs, model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert set(rows[2].languages) == {"en", "de"} and 0.4 < rows[2].score < 0.7
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_numerals_are_no_letters_and_nothing_may_be_learned_from(spark):
    docs = spark.createDataFrame([(1, "½ ²", "de"), (2, "und", None), (3, None, None)], "doc_id long, text string, lang string")
    one = language_mixture.train(docs.where("doc_id = 1").union(spark.createDataFrame([(9, "und auch", "de")], docs.schema)))
    assert [r.lang_pred for r in language_mixture.language_mixtures(docs, one).orderBy("doc_id").collect()] == ["und", "de", "und"]
    for nothing in (docs.limit(0), docs.where("doc_id = 3")):
        assert {r.lang_pred for r in language_mixture.language_mixtures(docs, language_mixture.train(nothing)).collect()} == {"und"}
    assert language_mixture.language_mixtures(docs.limit(0), one).collect() == []


def test_a_sample_of_very_many_rows_is_not_empty(spark):
    assert 0 < bounded_sample(spark.range(20_000_000), "id", 9).count() < 30


def test_held_out_languages(spark, sf01):
    langs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_mixture.document_languages(spark, sf01).where("held_out").join(langs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_thresholds_are_ordered_and_grades_follow_the_data():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    grade = np.digitize(2 * x[:, 0] - x[:, 1] + rng.logistic(size=3000), [-1, 2])
    weights, cuts = ordinal_quality.fit(x, grade, 3)
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(cuts, [-1, 2], atol=0.25)


def test_quality_tells_poor_text_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = ordinal_quality.document_quality(spark, sf01).join(labels, "doc_id").toPandas()
    assert ((rows["keep"]) == (rows["quality"] == 1)).mean() > 0.95
    assert np.all(rows["well_formed"] >= rows["good"])


def test_quality_of_documents_not_learned_from(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = ordinal_quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("grade")), 2)
    rows = ordinal_quality.quality_grades(docs, model).where(held_out).join(labels, "doc_id").toPandas()
    assert len(rows) > 100 and ((rows["expected_grade"] >= 0.5) == (rows["quality"] == 1)).mean() > 0.93


def test_grades_of_odd_rows(spark):
    rows = [(1, "good words here", "x"), (1, "good words here", "x"), (2, "bad bad bad bad", "x"), (None, None, None), (3, "", "x"), (4, "long text " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at_least string")
    ratings = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, grade int")
    graded = ordinal_quality.quality_grades(docs, ordinal_quality.train(docs, ratings, 2)).collect()
    assert len(graded) == 6 and all(0 <= r.expected_grade <= 1 and r.at_least == [r.expected_grade] for r in graded)
    grade = {r.doc_id: r.expected_grade for r in graded}
    assert grade[1] > 0.5 > grade[2]
    alike = ordinal_quality.quality_grades(docs, ordinal_quality.train(docs, ratings.limit(0), 2)).collect()
    assert len({r.expected_grade for r in alike}) == 1
    assert ordinal_quality.quality_grades(docs.limit(0), ordinal_quality.train(docs.limit(0), ratings, 2)).collect() == []


def test_insults_are_found_with_inserted_letters(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_strings", None)  # only tasks fit, which import their own copy
    # Made-up texts: the toxic ones hold one of two insults.
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8)))
    texts = [" ".join([word() for _ in range(20)] + ([["blockhead", "nitwit"][i % 2]] if i % 5 == 0 or i % 5 == 1 else [])) for i in range(400)]
    labelled = spark.createDataFrame([(i, t, int(i % 5 < 2)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, landmarks=100)
    asked = ["you blockhead", "you blo.ckhead", "you blockkhead", "n i t w i t", "a calm letter", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in toxicity.toxicity_scores(docs, model).orderBy("doc_id").collect()]
    assert min(scores[:4]) > 0.3 > max(scores[4:])


def test_too_few_labels_give_a_constant_score(spark):
    model = toxicity.train(spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "b"), (2, None)], "doc_id long, text string")
    assert len({r.toxicity for r in toxicity.toxicity_scores(docs, model).collect()}) == 1
