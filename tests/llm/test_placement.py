"""Shards, source mix, URL rules, fingerprints and preference pairs.  All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.llm import fingerprints, mixing, preferences, ranking, sharding, url_filter


def test_shards_follow_weights_and_growth_moves_rows_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", 300)
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = sharding.placed(docs, sharding.even_tree(8), sharding.even_tree(9)).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8) and r["size"] == 3 and r.text_crc32 == zlib.crc32("é".encode())
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(850 < len(s) < 1150 for s in slots.values())
    assert 700 < sum(r.grown_shard == 8 for r in rows) < 1100


def test_heavier_racks_gain_and_null_rows_are_placed(spark):
    tree = sharding.even_tree(4)
    heavy = [s._replace(weight=3.0) if s.rack == "rack0" else s for s in tree]
    ids = spark.range(4000).select(sharding.shard_of("id", tree).alias("a"), sharding.shard_of("id", heavy).alias("b"))
    moved = ids.where("a != b").collect()
    assert moved and all(r.b in (0, 1) for r in moved)
    odd = spark.createDataFrame([(None, None), (None, None), (1, "")], "doc_id long, text string")
    assert sorted(r.slot for r in sharding.placed(odd, sharding.even_tree(1)).collect()) == [0, 1, 2]
    assert sharding.placed(odd.limit(0), tree).count() == 0


def test_knapsack_finds_the_best_sum():
    rng = random.Random(3)
    for _ in range(60):
        counts = {rng.randint(2, 40): rng.randint(1, 3) for _ in range(4)}
        budget = rng.randint(1, 120)
        sums = {sum(k * n for k, n in zip(counts, take)) for take in itertools.product(
            *[range(n + 1) for n in counts.values()])}
        taken = mixing.knapsack(counts, budget)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= budget)
        assert all(n <= counts[k] for k, n in taken.items())


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a")], "doc_id long, text string, source string")
    got = mixing.mixed(docs, [5, 2, 1], ratio=1.5, max_repeats=2).collect()
    assert len(got) == 3001
    sources = {i: s for i, _, s in rows} | {9000: "a"}
    taken, targets = {}, {}
    for r in got:
        assert r.taken == r.times * r["size"] and 0 <= r.times <= 2
        s = sources[r.doc_id]
        taken[s], targets[s] = taken.get(s, 0) + r.taken, r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert all(abs(taken[s] - targets[s]) <= 2 for s in taken)
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in got)) < 1
    again = mixing.mixed(docs.repartition(7), [5, 2, 1], ratio=1.5, max_repeats=2).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}
    assert mixing.mixed(docs.limit(0), [1], 1.0, 1).count() == 0


def test_url_rules_equal_a_plain_search(spark):
    rng = random.Random(8)
    hosts = [".".join(h) for h in itertools.product(["www", "a", "b"], ["x", "y", "z"], ["com", "net"])] + ["x.com", "net"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/en/1', '/en', '/de/a?q=/en/'])}"
            for _ in range(400)] + [None, "", "no scheme/en/", "http://", "x://y.com#/en/", "f://" + "a." * 3000 + "net/"]
    block, allow = ["net/", "x.com/en/", "y.com/", "b.x.net/"], ["y.net/en/", "x.com/", "a.y.com/de/", "b.x.net/"]

    def judge(url: str | None) -> tuple:
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(r), len(r.partition("/")[0]), v == "block", v, r) for v, rules in (("block", block), ("allow", allow))
                for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/"):])]
        best = max(fits, default=None)
        return host, path, best and best[4], best[3] if best else "allow"

    pages = spark.createDataFrame([(i, u, "odd") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, block, allow).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert url_filter.judged(pages.limit(0), block, allow).count() == 0
    assert {r.verdict for r in url_filter.judged(pages, [], [], default="block").collect()} == {"block"}


def test_cascade_is_exact_for_every_key_asked(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("hash(key) % 40 = 0")
    test = url_filter.cascade(listed, universe)
    assert universe.where(test(F.col("key"))).exceptAll(listed).count() == 0
    assert listed.where(~test(F.col("key"))).count() == 0


def test_fingerprints_add_up(spark):
    df = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nb", "c"), (None, "", "x", "x\nx")], "p string, q string, r string, s string")
    fp = fingerprints.fingerprint
    rows = df.select((fp("p") == fp("q")).alias("same"), (fingerprints.added(fp("r"), fp("s")) == fp("p")).alias("sum"),
                     (fingerprints.removed(fp("p"), fp("s")) == fp("r")).alias("rest"),
                     (fp("r") == fp("s")).alias("other"), fingerprints.likeness(fp("p"), fp("r")).alias("near"),
                     F.length(fingerprints.as_text(fp("p"))).alias("n")).collect()
    assert [tuple(r)[:4] for r in rows] == [(True, True, True, False), (True, False, False, False)]
    assert 0 < rows[0].near < 1 and rows[0].n == 8 * (fingerprints.WHOLE + 1 + fingerprints.PARTS)


def plain_fingerprint(text: str) -> list[int]:
    """The fingerprint by its description, one paragraph after another."""

    def hashed(seed: int, piece: str) -> int:
        return xxhash.xxh64(piece.encode(), xxhash.xxh64(seed.to_bytes(4, "little"), 42).intdigest()).intdigest()

    total = [0] * (fingerprints.WHOLE + 1 + fingerprints.PARTS)
    for line in text.split("\n"):
        whole = [hashed(seed, line) for seed in range(fingerprints.WHOLE // 2)]
        phrases = [hashed(fingerprints.WHOLE, p) for p in set(re.split(fingerprints.PHRASE_END, line, flags=re.ASCII))]
        bits = [sum(h >> i + half & 1 for h in phrases) for i in range(fingerprints.PARTS // 2) for half in (0, 32)]
        own = [part for h in whole for part in (h % 2**32, h >> 32)] + [len(phrases)] + bits
        total = [(a + b) % 2**32 for a, b in zip(total, own)]
    return total


def test_fingerprints_equal_a_plain_sum_over_paragraphs(spark):
    texts = ["", "\n", "one line and the same line and", "the end. of one\nother words here!\nthe end. of one", "x " * 3000 + "\ny"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.f for r in df.select("text", fingerprints.fingerprint("text").alias("f")).collect()}
    assert got == {t: plain_fingerprint(t) for t in texts}


def test_an_edited_text_is_nearer_than_another(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdehnst", k=6)) for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([40, 400, 4000]))) for _ in range(200)] + ["junk " * 500] * 2
    rows = [(t, t[:len(t) * 3 // 4] + other[:len(t) // 4], other) for t, other in zip(texts, texts[1:-1])]
    own, edited, other = map(fingerprints.fingerprint, ("own", "edited", "other"))
    near = spark.createDataFrame(rows, "own string, edited string, other string").select(
        fingerprints.likeness(own, edited).alias("edited"), fingerprints.likeness(own, other).alias("other")).collect()
    assert all(0 <= r.other < r.edited <= 1 for r in near)


@pytest.mark.parametrize("keys", [[], [5], [-3, 7], list(range(0, 900, 7)), [2**62, -2**62, 0, 1, 2]])
def test_each_row_meets_the_next(spark, monkeypatch, keys):
    monkeypatch.setattr(ranking, "RUN_ROWS", 10)
    df = spark.createDataFrame([(k, str(k), 0) for k in keys], "id long, text string, run int").repartition(3)
    got = {r.id: r.next_text for r in ranking.with_next(df, "id", ["text"]).collect()}
    order = sorted(keys)
    assert got == {k: str(after) for k, after in zip(order, order[1:] + order[:1])}


def test_preference_pairs_share_their_prompt(spark):
    schema = "conv_id long, turn long, role string, text string, prompt string"
    start = [(1, 0, "system", "be kind"), (1, 1, "user", "hello")]
    chosen = [*start, (1, 2, "assistant", "hi there"), (2, 0, "user", "same"), (3, 0, "user", "alone"), (1, 1, "user", "hello")]
    rejected = [*start, (1, 2, "assistant", "go"), (1, 3, "user", None), (2, 0, "user", "same"), (None, None, None, None)]
    rows = preferences.preference_pairs(*[spark.createDataFrame([(*r, "x") for r in x], schema) for x in (chosen, rejected)])
    got = {r.conv_id: r for r in rows.collect()}
    assert sorted(got) == [1, 2] and got[1].prompt_turns == 2 and got[1].prompt.count("hello") == 1
    assert (got[2].chosen, got[2].rejected, got[2].chosen_spans) == ("", "", [])
    for text, spans, said in ((got[1].chosen, got[1].chosen_spans, "hi there"), (got[1].rejected, got[1].rejected_spans, "go")):
        assert [text[a:b] for a, b in spans] == [said + preferences.TURN_END]
