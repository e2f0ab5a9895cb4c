"""The divergence of sources against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from pricelens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _share(count, total, terms):
    return 1 + 10**9 * (count + 2) // (total + 2 * terms)


def _want(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    want = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 10]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: _share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept} for s, c in groups.items()}
        price = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for source in groups.keys() - {None}:
            pairs = [(-sum(price(source, o, t) for t in kept), o) for o in groups if o not in (None, source)]
            terms = [(-price(source, None, t), t) for t in kept if groups[source][t] and p[source][t] > p[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                want += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(ranked)]
    return want


def test_divergence_matches_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    words = [a + b for a in "abcdeéñß猫" for b in "xyzXYZ"]
    rows = []
    for lang, source in [("en", "a"), ("en", "b"), ("en", None), ("en", "é"), ("en", "z"), (None, "a"), (None, "b"), ("fr", "a"), ("de", "a"), ("de", "b")]:
        own = rng.sample(words, 30)
        rows += [(" ".join(rng.choice(own) + rng.choice(["", "7", ", _", "\n"]) for _ in range(rng.randint(0, 40))), lang, source) for _ in range(12)]
    rows = [r for r in rows if r[1] != "de"] + [(None, "de", "a"), ("", "de", "b"), ("rare words", "de", "b"), ("Ax " * 50_000, "en", "b")]
    rows += [rows[3]] * 5
    documents = spark.createDataFrame([(*r, 0, 1, 2) for r in rows], "text string, lang string, source string, n int, term int, id int")
    want = sorted(_want(rows))
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == want
    monkeypatch.setattr(divergence, "WIDEST_RANGE", 8)
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == want
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 7)
    text = "One two, ünd " * 20 + "x" * 30
    pieces = list(divergence._pieces(text.encode()))
    assert [t.decode() for terms in pieces for t in terms] == ["one", "two", "ünd"] * 20 + ["x" * 30]
    assert len(pieces) > 20


def test_equal_subtrees_are_one_node():
    table = np.array([[1, 2, 0, 0, 1, 2, 0, 0], [1, 2, 0, 0, 5, 5, 0, 0]])
    trees = divergence.SegmentTrees(table)
    assert [len(nodes) for nodes in trees.nodes] == [3, 2, 2]
    assert trees.roots[0] != trees.roots[1]
