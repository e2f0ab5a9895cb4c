"""Linking documents that share most of their word n-grams.

Documents are the rows of a sparse 0/1 matrix and n-grams its columns; the
matrix times its transpose holds the overlap of every two documents. Hardly any
of that product is needed, as bounds that follow from the sizes of the sets
show:

* Two sets of Jaccard similarity t share at least t times the larger one. So a
  row needs that many columns that other rows have as well. A sample of
  every row's columns (those with the smallest hashes) shows most rows to be
  without a partner before the matrix is built.
* With columns in order of rarity, two such rows share one of their first few.
  Rows are therefore multiplied only in blocks of rows that have such a column
  in common.

Rows with equal sets are one row. In each block, all rows are first compared
with a single one; what this links is a component. The rest of a block is
multiplied in tiles of bounded size that skip pairs already in one component,
and add one link for each two components found to touch. So a group of many
near copies never becomes a list of all its pairs, yet no link between
components is lost.

N-grams and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import component_labels
from pricelens.llm.xxh64 import P1, P2, hash_slices
from pricelens.session import materialize

NGRAM_WORDS = 5
#: Least similarity of linked documents, in percent.
MIN_PERCENT = 80
#: Percent of a row's columns that the first sample must find shared, beyond what a partner may lack.
SAMPLE_PERCENT = 10
#: Bits that hashes lose in the sample. Chance likenesses let a few more rows pass there, and rows get shorter.
SAMPLE_CUT = 16
#: Texts are read in pieces of about so many bytes, and tiles have about so many entries on either side.
PIECE_BYTES, TILE_ENTRIES = 1 << 20, 1 << 18
#: Bits of the filter for each text wanted, and how many bitmaps (4 KB each) it has at most.
FILTER_BITS, FILTER_BITMAPS = 16, 4096

_LOWER_AND_SPACES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def ngram_sets(texts: list[bytes], words: int = NGRAM_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each UTF-8 text's n-grams.

    Words are lower-cased in ASCII only. Fewer words than ``words`` are one
    n-gram, a text without words has none.
    """
    joined = b"\n" + b"\n".join(t.translate(_LOWER_AND_SPACES) for t in texts) + b"\n"
    characters = np.frombuffer(joined, np.uint8)
    gap = (characters == 32) | (characters == 10)
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    owner = np.searchsorted(np.flatnonzero(characters == 10), starts) - 1
    sizes = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(starts)) - first[owner]
    begins = np.flatnonzero((place == 0) | (place + words <= sizes[owner]))
    left = np.minimum(sizes[owner[begins]] - place[begins], words)
    of_word = np.append(hash_slices(joined, starts, ends - starts, words), np.zeros(words, np.uint64))
    mixed = left.astype(np.uint64)
    for k in range(words):
        further = (mixed ^ of_word[begins + k]) * P1
        mixed = np.where(k < left, (further ^ further >> np.uint64(29)) * P2, mixed)
    mixed = (mixed ^ mixed >> np.uint64(32)).view(np.int64)
    cuts = np.cumsum(np.bincount(owner[begins], minlength=len(texts)))
    return [np.unique(mixed[a:b]) for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]


def _set_hash(grams: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams)).view(np.int64))) if len(grams) else None


def _at_least(percent: int, size: Column | np.ndarray | int):
    """``percent`` of ``size``, rounded up."""
    return (size * percent + 99) // 100 if not isinstance(size, Column) else F.ceil(size * percent / 100)


def _hashed(documents: DataFrame, words: int, taken: int | None) -> DataFrame:
    """``row`` (a number), ``doc_id``, ``key`` (a hash of id and text), ``node`` (a hash of the n-gram set), ``size`` and ``grams`` of every row.

    The numbers hold only within what is written in one go.

    ``taken`` is the percentage of n-grams wanted, plus one, smallest first; all if it is None.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // PIECE_BYTES)) + 1 if texts else []
            for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                sets = ngram_sets(texts[a:b], words)
                grams = sets if taken is None else [s[: _at_least(taken, len(s)) + 1] >> SAMPLE_CUT for s in sets]
                offsets = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
                arrays = [pa.array(map(_set_hash, sets), pa.int64()), pa.array(map(len, sets), pa.int64())]
                arrays.append(pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *grams])))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), *arrays], names)

    names = ["doc_id", "key", "node", "size", "grams"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))
    hashed = texts.mapInArrow(run, f"doc_id {kind}, key long, node long, size long, grams array<long>")
    return hashed.withColumn("row", F.monotonically_increasing_id())


def _shared(sets: DataFrame) -> DataFrame:
    """``row`` and ``gram`` of each n-gram that several rows have, and the number of these ``rows``.

    The n-grams are by far the most data here, so they are shuffled only once.
    """
    entries = sets.select("row", F.explode("grams").alias("gram"))
    return entries.withColumn("rows", F.count("*").over(Window.partitionBy("gram"))).filter("rows > 1")


def _promising(hashed: DataFrame, min_percent: int) -> DataFrame:
    """The ``key`` of one document for each set that may have a partner, judged by the sample of its n-grams.

    Linked sets share their common n-grams with the smallest hashes, and of
    these as many as ``SAMPLE_PERCENT`` of the smaller set lie in both samples.
    """
    found = _shared(hashed).groupBy("row").agg(F.count("*").alias("found"))
    least = F.greatest(F.lit(1), F.floor(F.col("size") * min_percent * SAMPLE_PERCENT / 10_000))
    rows = hashed.select("row", "key", "node", "size").join(found, "row").filter(F.col("found") >= least)
    return rows.groupBy("node").agg(F.min("key").alias("key")).select("key")


def _prefiltered(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``key`` is in ``wanted``, and a few others.

    A bit is set for every wanted key. The bitmaps are small enough to be sent
    to all tasks, so that most texts that are not wanted need no shuffle.
    """
    bitmaps = min(FILTER_BITMAPS, wanted.count() * FILTER_BITS // (1 << 15) + 1)
    slot = F.pmod("key", F.lit(bitmaps << 15)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return documents.join(F.broadcast(bits), (F.bitmap_bucket_number(slot) == F.col("bitmap")) & is_set, "left_semi")


def _incidence(sets: DataFrame, min_percent: int) -> DataFrame:
    """The matrix: ``row``, ``size``, its shared ``columns``, rarest first, and how many of them are ``leading``."""
    gathered = _shared(sets).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rows", "gram"))).alias("columns"))
    leading = (F.size("columns") - _at_least(min_percent, F.col("size")) + 1).cast("int").alias("leading")
    matrix = gathered.join(sets.select("row", "size"), "row").select("row", "size", F.col("columns.gram").alias("columns"), leading)
    return matrix.filter("leading > 0")


def _blocks(matrix: DataFrame) -> DataFrame:
    """Rows that share a leading column: ``block`` (the least such row) and ``row``, each pair once."""
    leading = matrix.select("row", F.explode(F.slice("columns", F.lit(1), F.col("leading"))).alias("column"))
    owners = leading.groupBy("column").agg(F.min("row").alias("block"), F.max("row").alias("last")).filter("block <> last")
    return leading.join(owners.drop("last"), "column").select("block", "row").distinct()


def _linked(overlap: Column, size: Column, other: Column, min_percent: int) -> Column:
    return overlap * 100 >= (size + other - overlap) * min_percent


def _links_in_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Links between components: every row of the left side against every row of the right side.

    Overlaps with all right rows of a fitting size are accumulated at once.
    """
    tile = tile.sort_by([("size", "ascending"), ("row", "ascending")])
    names, sizes, is_left = (tile[c].to_numpy() for c in ("row", "size", "is_left"))
    _, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
    columns = tile["columns"].combine_chunks()
    counts = columns.value_lengths().to_numpy()
    starts = np.append(0, np.cumsum(counts))
    distinct, codes = np.unique(columns.flatten().to_numpy(), return_inverse=True)
    right = np.flatnonzero(~is_left)
    right_sizes, right_starts = sizes[right], np.append(0, np.cumsum(counts[right]))
    right_codes = codes[np.repeat(~is_left, counts)]
    marked = np.zeros(len(distinct), np.int32)
    links = []
    for row in np.flatnonzero(is_left):
        low = np.searchsorted(right_sizes, _at_least(min_percent, sizes[row]))
        high = np.searchsorted(right_sizes, sizes[row] * 100 // min_percent, "right")
        if low == high:
            continue
        own = codes[starts[row] : starts[row + 1]]
        marked[own] = 1
        hits = marked[right_codes[right_starts[low] : right_starts[high]]]
        overlap = np.add.reduceat(hits, right_starts[low:high] - right_starts[low]).astype(np.int64)
        marked[own] = 0
        near = right[low:high][overlap * 100 >= (sizes[row] + right_sizes[low:high] - overlap) * min_percent]
        touched, example = np.unique(component[near], return_index=True)
        for other, name in zip(touched, names[near[example]], strict=True):
            if other != component[row]:
                links.append((names[row], name))
                component[component == other] = component[row]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _remaining_links(matrix: DataFrame, blocks: DataFrame, min_percent: int) -> DataFrame:
    """Links between rows of a block that are in different components. ``blocks`` has the rows' ``component``."""
    rows = blocks.join(matrix.select("row", "size", "columns"), "row")
    parts = rows.groupBy("block", "component").agg(F.count("*").alias("rows"), F.sum(F.size("columns")).alias("entries"))
    main = F.max(F.struct("rows", "component", "entries")).alias("main")
    stats = parts.groupBy("block").agg(main, F.count("*").alias("parts"), F.sum("entries").alias("entries")).filter("parts > 1")
    tiles = [F.ceil(e / TILE_ENTRIES).cast("int") for e in (F.col("entries") - F.col("main.entries"), F.col("entries"))]
    stats = materialize(stats.select("block", F.col("main.component").alias("main"), tiles[0].alias("left"), tiles[1].alias("right")), "ngram-mixed")
    mixed = rows.join(stats, "block")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        tile = F.pmod(F.xxhash64("row"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        kept = ["block", "row", "size", "component", "columns"]
        return side.select(*kept, F.lit(own == "left").alias("is_left"), tile.alias(f"{own}_tile"), every.alias(f"{other}_tile"))

    tiled = dealt(mixed.filter("component <> main"), "left", "right").unionByName(dealt(mixed, "right", "left"))
    tiles = tiled.groupBy("block", "left_tile", "right_tile")
    return tiles.applyInArrow(lambda tile: _links_in_tile(tile, min_percent), "a long, b long")


def linked_documents(documents: DataFrame, *, words: int = NGRAM_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``min_percent``, directly or through others.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_ngrams``
    (size of the set) and ``component_id`` (the smallest ``doc_id`` of the
    group) of every row, also of repeated ones. A text without words, or null,
    has no n-grams and is linked with nothing. A group without any ``doc_id``
    has a null ``component_id``.
    """
    sample = 100 - min_percent + SAMPLE_PERCENT
    hashed = materialize(_hashed(documents, words, sample), "ngram-documents")
    wanted = materialize(_promising(hashed.dropna(subset=["node"]), min_percent), "ngram-promising")
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    likely = _prefiltered(keyed, wanted).join(wanted, "key", "left_semi").dropDuplicates(["key"])
    sets = materialize(_hashed(likely, words, None), "ngram-sets")
    matrix = materialize(_incidence(sets, min_percent), "ngram-matrix")
    blocks = materialize(_blocks(matrix), "ngram-blocks")

    one, other = (matrix.select(F.col("row").alias(n), F.struct("size", "columns").alias(f"row_{n}")) for n in "ab")
    pairs = blocks.filter("block <> row").toDF("a", "b").join(one, "a").join(other, "b")
    overlap = F.size(F.array_intersect("row_a.columns", "row_b.columns"))
    links = pairs.filter(_linked(overlap, F.col("row_a.size"), F.col("row_b.size"), min_percent)).select("a", "b")
    labels = component_labels(links)

    labelled = blocks.join(labels.toDF("row", "component"), "row", "left").select("block", "row", F.coalesce("component", "row").alias("component"))
    more = materialize(_remaining_links(matrix, materialize(labelled, "ngram-labelled"), min_percent), "ngram-links")
    if not more.isEmpty():
        labels = component_labels(more.unionByName(labels.toDF("a", "b")))

    known = labels.toDF("row", "of").join(sets.select("row", "node"), "row").join(sets.select(F.col("row").alias("of"), F.col("node").alias("component")), "of")
    smallest = hashed.dropna(subset=["node"]).groupBy("node").agg(F.min("doc_id").alias("first_id")).join(known.select("node", "component"), "node", "left")
    smallest = materialize(smallest.select("node", "first_id", F.coalesce("component", "node").alias("component")), "ngram-smallest")
    groups = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(smallest.join(groups, "component").select("node", "component_id"), "ngram-groups")
    named = hashed.select("doc_id", "node", F.col("size").alias("n_ngrams")).join(groups, "node", "left")
    return named.select("doc_id", "n_ngrams", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
