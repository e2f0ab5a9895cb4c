"""How far the words of sources differ, within each language.

The term counts of a source form a vector over the terms of its language. The
vectors are cut into ranges of terms, and in each range a source's counts are
the leaves of a segment tree. Trees are hash-consed: equal subtrees, of one
source or of several, are one node. To price two sources, both trees are walked
together from their roots, and a pair of nodes that comes up again is not
entered a second time. Terms are numbered by falling frequency, so neighbours
have similar counts and most subtrees of rare terms are shared.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.sharding import with_slots
from pricelens.session import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are in billionths.
SCALE = 10**9
#: Most counts of one range of terms over all sources of a language, and the widest range.
RANGE_COUNTS, WIDEST_RANGE = 1 << 22, 1 << 12

#: Terms counted by a task before it passes them on, and bytes of text split at a time.
COUNTED_TERMS, PIECE_BYTES = 1_000_000, 1 << 20

#: Letters in lower case, other ASCII characters as spaces; bytes of longer characters stay.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

_PRICES = "lang string, source string, part string, item string, value long"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists from about a megabyte each."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term in each ``lang`` and ``source``.

    Tasks add up their own texts before anything is shuffled. A source without
    terms has one row with a null ``term``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in counts.items():
                terms = [None, *occurrences]
                sums = [[0, *occurrences.values()], [0, *(documents[t] for t in occurrences)]]
                columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string())]
                columns += [pa.array(terms, pa.binary()).cast(pa.string()), *(pa.array(s, pa.int64()) for s in sums)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in _pieces(text or b""):
                    occurrences.update(terms)
                    seen.update(terms)
                documents.update(seen)
            if sum(len(occurrences) for occurrences, _ in counts.values()) > COUNTED_TERMS:
                yield from flush()
        yield from flush()

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class SegmentTrees:
    """Hash-consed segment trees over the rows of a table of counts, whose width is a power of two.

    ``nodes[k]`` has the two children of every distinct node ``k`` levels above
    the leaves, ``counts`` what each distinct leaf stands for.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.counts, level = _named(table)
        self.nodes: list[np.ndarray] = []
        while level.shape[1] > 1:
            pairs, level = _named(level[:, ::2].astype(np.int64) << 32 | level[:, 1::2])
            self.nodes.append(np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1))
        self.roots = level[:, 0]

    def price(self, row: int, other: int, row_shares: np.ndarray, other_shares: np.ndarray) -> int:
        """The divergence of two rows, summed over all columns.

        ``row_shares`` and ``other_shares`` give the shares of each distinct
        count. Every pair of nodes is entered once, however often it occurs.
        """
        pairs = np.array([self.roots[row] << 32 | self.roots[other]], np.int64)
        entered = []
        for nodes in reversed(self.nodes):
            below = (nodes[pairs >> 32] << 32 | nodes[pairs & 0xFFFFFFFF]).ravel()
            pairs, places = np.unique(below, return_inverse=True)
            entered.append(places.reshape(-1, 2))
        prices = divergence(row_shares[pairs >> 32], other_shares[pairs & 0xFFFFFFFF])
        for places in reversed(entered):
            prices = prices[places].sum(axis=1)
        return int(prices[0])


def _named(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and for each value its place among them."""
    distinct, places = np.unique(values, return_inverse=True)
    return distinct, places.reshape(values.shape)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Triangular discrimination of two shares in billionths, rounded down."""
    return (p - q) ** 2 // (p + q)


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of ``counts`` in ``total``, in billionths, without overflow for any count."""
    return np.array([1 + SCALE * (count + 2) // (total + 2 * terms) for count in counts.tolist()], np.int64)


def _price_range(entries: pa.Table, sources: pa.Table, top_terms: int) -> pa.Table:
    """All prices of one range of terms: of pairs of sources, and of each source's most telling terms.

    ``entries`` has the counts (``source``, ``at``, ``n``, ``term``), ``sources``
    all sources of the language with their ``total`` and the language's ``terms``.
    """
    names = sorted(sources["source"].to_pylist())
    totals = dict(zip(sources["source"].to_pylist(), sources["total"].to_pylist(), strict=True))
    width, terms = sources["width"][0].as_py(), sources["terms"][0].as_py()
    of_name = {name: row for row, name in enumerate(names)}
    table = np.zeros((len(names) + 1, width), np.int64)
    rows = np.array([of_name[name] for name in entries["source"].to_pylist()], np.int64)
    places = entries["at"].to_numpy()
    table[rows, places] = entries["n"].to_numpy()
    table[-1] = table.sum(axis=0)
    used = np.unique(places)
    words = dict(zip(places.tolist(), entries["term"].to_pylist(), strict=True))
    by_word = {place: rank for rank, place in enumerate(sorted(words, key=lambda at: words[at].encode()))}
    word_ranks = np.array([by_word[place] for place in used.tolist()])

    trees = SegmentTrees(table)
    unused = width - len(used)
    all_totals = [totals[name] for name in names] + [sum(totals.values())]
    priced = [shares(trees.counts, total, terms) for total in all_totals]
    none = [shares(np.zeros(1, np.int64), total, terms) for total in all_totals]
    found: list[tuple[str, str, str, int]] = []
    for row, name in enumerate(names):
        for other in range(row):
            value = trees.price(row, other, priced[row], priced[other]) - unused * int(divergence(none[row], none[other])[0])
            found += [(name, "pair", names[other], value), (names[other], "pair", name, value)]
        counts = table[row, used]
        p = priced[row][np.searchsorted(trees.counts, counts)]
        q = priced[-1][np.searchsorted(trees.counts, table[-1, used])]
        telling = np.flatnonzero((counts > 0) & (p > q))
        values = divergence(p[telling], q[telling])
        best = np.lexsort((word_ranks[telling], -values))[:top_terms]
        found += [(name, "term", words[int(used[telling[i]])], int(values[i])) for i in best]
    columns = list(zip(*found, strict=True)) or [()] * 4
    lang = pa.array([sources["lang"][0].as_py()] * len(found), pa.string())
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    arrays = [lang, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
    return pa.Table.from_arrays(arrays, [c.split()[0] for c in _PRICES.split(", ")])


def source_divergence(documents: DataFrame, *, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the words of every source with those of the other sources of its language, and with the language.

    ``documents`` has ``lang``, ``source`` and ``text``; null counts as empty in
    each, and a language or source may be empty. Terms in fewer than
    ``min_documents`` documents of a language are left out. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: under ``pair`` every
    other source with its divergence, under ``term`` the ``top_terms`` terms
    that the source has more often than its language. Largest values come
    first, ties in order of the item's bytes. Repeated rows count as often as
    they occur; an empty table gives an empty result.
    """
    counts = materialize(term_counts(documents), "divergence-counts")
    terms = counts.dropna(subset=["term"]).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), (-F.sum("n")).alias("rarity"))
    order = ["rarity", "term"]
    terms = terms.filter(F.col("docs") >= min_documents).repartitionByRange("lang", *order)
    terms = materialize(with_slots(terms.select("lang", *order), "lang", order, "id"), "divergence-terms")

    entries = counts.select("lang", "source", "term", "n").join(terms.select("lang", "term", "id"), ["lang", "term"])
    entries = materialize(entries, "divergence-entries")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = materialize(sources.fillna(0, ["total", "terms"]), "divergence-sources")

    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = min(WIDEST_RANGE, 1 << max(0, (RANGE_COUNTS // most).bit_length() - 1))
    placed = entries.select("lang", F.floor(F.col("id") / width).alias("range"), "source", (F.col("id") % width).alias("at"), "n", "term")
    ranges = terms.select("lang", F.floor(F.col("id") / width).alias("range")).distinct()
    compared = sources.join(ranges, "lang").withColumn("width", F.lit(width))
    by_range = placed.groupBy("lang", "range").cogroup(compared.groupBy("lang", "range"))
    prices = materialize(by_range.applyInArrow(partial(_price_range, top_terms=top_terms), _PRICES), "divergence-prices")

    others = sources.select("lang", F.col("source").alias("item"))
    sums = prices.filter("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(others, "lang").filter("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    ranked = pairs.unionByName(prices.filter("part = 'term'")).withColumn("rank", rank)
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
