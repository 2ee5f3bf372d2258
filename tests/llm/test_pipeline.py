"""Stages of the corpus pipeline on tables with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_searches import made_up_text


def test_rows_are_dropped_by_row_and_not_by_id(spark, tmp_path):
    rng = random.Random(5)
    a, b, c, d, item = (made_up_text(rng, 60) for _ in range(5))
    leak = f"{a} {item} {b}"
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a), (4, leak), (4, made_up_text(rng, 50)), (None, f"{c} {item}")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")

    def kept(stage):
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=repr)

    assert kept(corpus_pipeline.without_near_duplicates) == sorted([(1, a), (2, b), (3, c), (None, d), *rows[8:]], key=repr)
    assert kept(corpus_pipeline.without_benchmark) == sorted((r for r in rows if item not in r[1]), key=repr)


def test_all_stages_keep_clean_texts_and_other_columns(spark, tmp_path):
    # Made-up documents: the toxic ones hold an insult, one row names a made-up person.
    rng = random.Random(8)
    names = ["row_key", "row_file", "place", "document", "toxicity", "entities", "content"]  # what stages and operators call their own columns
    texts = [made_up_text(rng, 80) + (" you nitwit" if i % 4 == 0 else "") for i in range(240)]
    item = made_up_text(rng, 40)
    ids = [None if i % 10 == 1 else i - (i % 12 == 3) for i in range(240)]
    extra = [(5, f"{texts[1]} {item}"), (None, None), (None, ""), (5, "Then Mary Smith " + made_up_text(rng, 60)), (ids[2], texts[2])]
    rows = [(i, t, len(t or ""), *names) for i, t in [*zip(ids, texts), *extra]]
    schema = "doc_id long, text string, n_chars int, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    toxic = [(i, int("nitwit" in t)) for i, t in zip(ids, texts)]
    labels = {i: t for i, t in toxic if i is not None and ids.count(i) == 1}
    spark.createDataFrame(list(labels.items()), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "n_chars", *names]
        assert all(r[3:] == tuple(names) and r.n_chars in (None, len(r.text or "")) for r in docs.collect())
    kept = sorted((r.text or "") for r in docs.collect())
    assert set(kept) >= {t for t in texts if "nitwit" not in t} and kept.count(texts[2]) == 1
    assert not any("Mary Smith" in t or item in t for t in kept)
    assert corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).count() == len(kept)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, f"{tmp_path}/none").count() == len(kept)  # nothing learned, nothing dropped
    content = b"".join(r.content for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert sorted(content.split(b"\xff")[:-1]) == [t.encode() for t in kept]
