"""Near duplicates, repeated lines and leaks against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from feedlens.llm import decontamination, line_dedup, near_duplicates

DOCS = "doc_id long, text string, class_id int, links string"


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"new{seed}x{i}"
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies of several distances, a chain, short, blank, null and one long text."""
    out: dict[int, str | None] = {}
    for k in range(12):
        base = made_up_words(k, 80)
        out[k * 10] = " ".join(base)
        for j in range(1, 6):
            out[k * 10 + j] = " ".join(edited(base, 100 * k + j, j - 1))
    long = made_up_words(99, 30_000)
    out |= {200: " ".join(long), 201: " ".join(edited(long, 5, 20)), 202: None, 203: "", 204: "one two", 205: "One  two",
            206: "one two three", 207: "!", 208: " "}
    return out


def ngrams(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    if not words:
        return frozenset([text or ""])
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: ngrams(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    different = {i: set() for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            if (texts[a] or "") != (texts[b] or ""):
                different[a].add(texts[b])
                different[b].add(texts[a])
            root[max(find(a), find(b))] = min(find(a), find(b))
    assert {i: r.class_id for i, r in got.items()} == {i: find(i) for i in texts}
    assert {i: r.links for i, r in got.items()} == {i: len(d) for i, d in different.items()}
    assert got[0].copies == 2 and got[202].copies == 2


@pytest.mark.parametrize("bound, most", [("PART_NGRAMS", 500), ("PART_ROWS", 10)])
def test_a_bucket_in_many_parts_loses_no_link(spark, monkeypatch, bound, most):
    monkeypatch.setattr(near_duplicates, bound, most)
    base = made_up_words(1, 100)
    docs = spark.createDataFrame([(i, " ".join(edited(base, i, 1)), 0, "") for i in range(60)], DOCS)
    rows = near_duplicates.near_duplicates(docs, recall=1 - 1e-9).collect()
    assert {r.class_id for r in rows} == {0} and {r.links for r in rows} == {59}


def test_many_short_texts_are_compared_in_small_parts(spark):
    members = spark.range(12_000).selectExpr("id", "0 AS band", "7L AS value", "array(7L) AS bands")
    sets = spark.range(12_000).selectExpr("id", "sequence(id, id + 9) AS grams")
    dealt = near_duplicates.dealt_in_parts(members, sets)
    pairs = dealt.groupBy("low_part", "high_part").count().collect()
    parts = {p for r in pairs for p in (r.low_part, r.high_part)}
    assert len(pairs) == len(parts) * (len(parts) + 1) / 2
    assert max(r["count"] for r in pairs) < 2.2 * near_duplicates.PART_ROWS


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(1, "a b c d e f", 0, "")] * 3 + [(None, "a b c d e f", 0, ""), (None, "only here", 0, "")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.copies) for r in got) == [(0, 0, 1), (0, 1, 4)] + [(1, 1, 4)] * 3


def test_repeated_lines_equal_brute_force(spark, texts):
    lines = [t for t in texts.values() if t and len(t) < 5000]
    docs = {i: "\n".join([line for k in range(5) for line in (
        lines[(7 * i + k) % len(lines)], " ".join(made_up_words(1000 + 5 * i + k, 30)))] + ["", "so it is"]) for i in range(20)}
    docs |= {30: None, 31: ""}
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in docs.items()], DOCS)
    got = {(r.doc_id, r.line): (r.of_id, r.of_line) for r in line_dedup.repeated_lines(df).collect()}
    seen: list[tuple[tuple[int, int], set]] = []
    want = set()
    for i, t in sorted(docs.items()):
        for k, line in enumerate((t or "").split("\n")):
            words = set(line.lower().split())
            if words and any(len(words & w) >= 0.8 * len(words | w) for _, w in seen):
                want.add((i, k))
            if words:
                seen.append(((i, k), words))
    assert set(got) == want and all(of < at for at, of in got.items())
    clean = {r.doc_id: r for r in line_dedup.without_lines(df, line_dedup.repeated_lines(df)).collect()}
    assert clean[30].text is None and clean[0].links == "x"
    assert sum(len((r.text or "").split("\n")) for r in clean.values()) <= sum(
        len((t or "").split("\n")) for t in docs.values())


def test_leaks_tolerate_replaced_words(spark):
    items = [made_up_words(s, 40) for s in range(5)] + [made_up_words(50, 14), made_up_words(51, 6)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "")],
                                      "item_id long, text string")
    noise = made_up_words(77, 300)
    swapped = [w if i % 9 else "other" for i, w in enumerate(items[1])]
    docs = {
        1: noise[:50] + items[0] + noise[50:90], 2: noise[:5] + swapped, 3: noise, 4: items[2][20:] + noise,
        5: noise + items[3][:15], 6: [f"{w.upper()}," for w in items[4]], 7: items[5], 8: items[6], 9: items[0][:8] + noise}
    rows = [(i, " ".join(w), 0, "") for i, w in docs.items()] + [(10, None, 0, ""), (11, "", 0, "")]
    got = {(r.doc_id, r.item_id): r.first_word for r in decontamination.leaks(
        spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert got == {(1, 0): 50, (2, 1): 5, (4, 2): -20, (5, 3): 300, (6, 4): 0, (7, 5): 0}
    assert decontamination.leaks(spark.createDataFrame([], DOCS), benchmark).count() == 0
    assert decontamination.leaks(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).count() == 0


def test_repeated_lines_of_empty_null_and_repeated_rows(spark):
    schema = "doc_id long, text string, line string"
    odd = [(1, "a b c\n\na B c", "x"), (1, "q", "y"), (2, "\n", "z"), (3, "a b c", "z"), (4, None, "x"), (None, "a b c", "x")]
    assert line_dedup.repeated_lines(spark.createDataFrame([], schema)).count() == 0
    got = line_dedup.repeated_lines(spark.createDataFrame(odd, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 0), (3, 0, 1, 0)]


def test_many_near_copies_of_a_line_are_not_compared_pair_by_pair(spark, monkeypatch):
    tables = {}

    def counted(df, name, stored=line_dedup.stored):
        out = stored(df, name)
        tables[name] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "stored", counted)
    base = made_up_words(3, 60)
    docs = spark.createDataFrame([(i, " ".join(edited(base, i, 1 if i else 0)), 0, "") for i in range(300)], DOCS)
    got = line_dedup.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.of_id) for r in got) == [(i, 0) for i in range(1, 300)]
    assert max(tables.values()) < 10 * 300
