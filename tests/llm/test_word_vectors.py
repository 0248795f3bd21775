"""Context vectors and their means against a plain computation.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.llm import quality


@pytest.mark.parametrize("chunk", [3, 1 << 18])
def test_vectors_equal_plain_sums(spark, monkeypatch, chunk):
    monkeypatch.setattr(quality, "CHUNK_WORDS", chunk)
    texts = ["one two three two", "", None, "two", "three one, one"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    places = [r.places for r in docs.orderBy("id").select(quality.token_places("text").alias("places")).collect()]
    dimensions, signs = quality.random_vectors()
    sums = {p: np.zeros(quality.DIMENSIONS) for row in places for p in row}
    for row in places:
        for i, p in enumerate(row):
            for j in range(max(0, i - quality.WINDOW), min(len(row), i + quality.WINDOW + 1)):
                if j != i:
                    sums[p][dimensions[row[j]]] += signs[row[j]]
    table = np.zeros((quality.PLACES, quality.DIMENSIONS))
    unit = {p: s / np.linalg.norm(s) for p, s in sums.items() if s.any()}
    for p, vector in unit.items():
        table[p] = vector - np.mean(list(unit.values()), axis=0)
    vectors = quality.context_vectors(docs)
    assert np.allclose(vectors, table, atol=1e-5)
    for r in quality.pooled(docs, vectors).collect():
        mean = table[places[r.id]].mean(axis=0) if places[r.id] else np.zeros(quality.DIMENSIONS)
        assert np.allclose(r.vector, mean, atol=1e-5)
