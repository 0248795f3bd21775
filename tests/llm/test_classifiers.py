"""Held-out accuracy of the classifiers, and their defined results on odd input."""

from __future__ import annotations

import pytest

from feedlens.llm import quality, queries, toxicity


def auc(rows: list[tuple[float, int]]) -> float:
    """Chance that a positive row scores above a negative one, ties counting half."""
    positive, negative = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (len(positive) * len(negative))


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.85),
                                                 (queries.quality_scores, "quality", 0.95)])
def test_held_out_rows_are_told_apart(spark, sf_dir, query, label, least):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    scores = query(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", label).collect()
    assert auc([tuple(r) for r in rows]) > least
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxic_texts_are_told_apart_in_every_language(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id").collect()
    for lang in ("de", "en", "es", "fr"):
        assert auc([(r.score, r.toxic) for r in rows if r.lang == lang]) > 0.95, lang


@pytest.mark.parametrize("score", [toxicity.toxicity, quality.quality])
def test_odd_rows_are_scored(spark, score):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "some words " * 20_000, 0), (3, "twice", 0), (None, "x", 0)],
                                 "doc_id long, text string, label int")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score(docs, none).collect()] == [0.0] * 5
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, label int")
    assert [r.score for r in score(docs, one).collect()] == [1.0] * 5
    both = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in score(docs, both).collect()) and score(docs, both).count() == 5
    assert score(docs.limit(0), both).count() == 0
