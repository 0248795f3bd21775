"""Stages from documents to shards.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from feedlens.llm import queries, toxicity

DOCS = "doc_id long, text string, source string"


def test_repeated_rows_and_rows_without_an_id_are_told_apart(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = ["a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"]
    rows = [(1, texts[0], "x")] * 3 + [(2, texts[1], "x"), (2, texts[2], "x"), (None, texts[0], "x")] + [(None, texts[3], "x")] * 2
    docs = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert docs.count() == len(rows)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in got) == texts and len({r.doc_id for r in got}) == 4
    assert [r.doc_id for r in got if r.text == texts[0]] == [1] and all(r.doc_id for r in got)


def test_documents_predicted_toxic_go(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "toxicity", lambda docs, _: docs.selectExpr("doc_id", "doc_id / 10 AS score"))
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(10)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {0, 1, 2}


def test_the_mix_holds_documents_as_often_as_it_says(spark, tmp_path):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(300)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    times = {r.doc_id: r.times for r in queries.source_mix(spark, str(tmp_path)).collect() if r.times}
    got = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).groupBy("doc_id").count().collect()
    assert dict(map(tuple, got)) == times and max(times.values()) == 2


def made_up_text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghik", k=6)) for _ in range(n))


def test_all_stages_keep_clean_documents_and_further_columns(spark, tmp_path):
    """Made-up documents: toxic ones, near copies, one with a benchmark passage, and columns named like helpers."""
    rude = "you stupid idiot shut up you are a moron "
    passage = made_up_text(999, 40)
    docs = [(i, made_up_text(i), "ab"[i % 2]) for i in range(300)]
    docs += [(1000 + i, f"{made_up_text(500 + i)} {rude * 6}", "a") for i in range(60)]
    docs += [(2000 + i, f"{made_up_text(7)} copy{i}", "b") for i in range(5)] + [(3000, f"{made_up_text(800)} {passage}", "a")]
    docs += [(None, made_up_text(900), "a"), (3, made_up_text(901), None), (4000, None, "b"), (4001, "", "b")]
    extra = [(*d, 7, "c", "s", -1, "w") for d in docs]
    spark.createDataFrame(extra, "doc_id long, text string, source string, times int, copy string, shared string,"
                                 " shard int, words string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 1000)) for i in [*range(200), *range(1000, 1040)]], "doc_id long, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all((r.times, r.copy, r.shared, r.words) == (7, "c", "s", "w") and 0 <= r.shard < 8 for r in got)
    texts = Counter(r.text for r in got)
    assert max(texts.values()) <= 2 and passage not in "".join(t or "" for t in texts)
    assert not any(rude in (t or "") for t in texts)
    assert sum(made_up_text(7) in (t or "") for t in texts) <= 1
    clean = {made_up_text(i) for i in range(300) if i != 7}
    assert len(clean & texts.keys()) >= 0.6 * len(clean)  # the mix takes some sources' documents only in part


def test_each_stage_of_an_empty_table_is_empty(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
