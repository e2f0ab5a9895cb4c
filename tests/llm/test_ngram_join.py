"""The n-gram join against a comparison of all pairs, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm import ngram_join


def _grams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _want(rows):
    """Doc, size and smallest linked doc of every row, from all pairs."""
    sets = [_grams(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            smallest[g] = min(doc, smallest.get(g, doc))
    return [(doc, len(s), smallest.get(g)) for (doc, _), s, g in zip(rows, sets, group)]


def _rows(rng):
    passage = " ".join(rng.choice("pqrstuv") * 2 + str(i) for i in range(60))
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two  Words", "É é", passage, "a " * 3000]
    for group in range(8):
        base = [f"{rng.choice('abcdefgh')}{rng.randint(0, 40)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(14):
            copy = [w if rng.random() > 0.012 * (group % 4) else "new" for w in base]
            texts.append(" ".join(copy[rng.randint(0, 3) :]) + (" " + passage if group == 7 else ""))
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[-1], rows[-1], (None, texts[-2]), (None, "without id"), (None, None)]


@pytest.mark.parametrize("tile_entries", [ngram_join.TILE_ENTRIES, 400])
def test_groups_match_all_pairs(spark, monkeypatch, tile_entries):
    monkeypatch.setattr(ngram_join, "TILE_ENTRIES", tile_entries)
    rows = _rows(random.Random(8))
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, size int")
    got = sorted(map(tuple, ngram_join.linked_documents(documents).collect()), key=str)
    assert got == sorted(_want(rows), key=str)
    assert len({r[2] for r in got}) < len(rows) / 2


def test_no_rows_give_no_groups(spark):
    assert ngram_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similarity_bound_is_exact(spark):
    # 8 of 10 n-grams in common are just enough, 7 of 9 are not.
    words = [f"w{i}" for i in range(14)]
    enough, fewer = words[:13], words[:12]
    rows = [(1, " ".join(enough)), (2, " ".join(enough[:-1] + ["x"])), (3, " ".join(f"v{w}" for w in fewer)), (4, " ".join(f"v{w}" for w in fewer[1:]) + " x")]
    got = ngram_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(_want(rows))
    assert len({r["component_id"] for r in got}) == 3


def test_ngrams_are_shuffled_once(spark, capsys):
    documents = spark.createDataFrame(_rows(random.Random(8)), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for step in (ngram_join._promising, ngram_join._incidence):
            step(ngram_join._hashed(documents, 5, None), 80).explain()
            assert capsys.readouterr().out.count("hashpartitioning(gram#") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("bitmaps", [ngram_join.FILTER_BITMAPS, 1])
def test_filter_keeps_all_wanted_texts_and_few_others(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(ngram_join, "FILTER_BITMAPS", bitmaps)
    documents = spark.range(40_000).select("id", F.xxhash64("id").alias("key"))
    wanted = documents.filter("id % 10 = 0").select("key")
    kept = {r["id"] for r in ngram_join._prefiltered(documents, wanted).collect()}
    assert kept >= set(range(0, 40_000, 10))
    assert len(kept) < 10_000
