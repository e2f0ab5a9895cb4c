"""SimHash near-deduplication with fuzzy keys from a Golay code.

A document's fingerprint has a bit for each bit position of its shingle hashes,
set when most shingles have it set. Documents are near copies when their
fingerprints differ in few bits.

Close fingerprints are found by keys. The 64 bits are cut into three segments,
and each segment is decoded to the index of the nearest codeword of the perfect
binary Golay code (23 bits, 12 of them information). With at most three
differing bits, two of the three segments differ in at most one bit. One side
of the join therefore lists all codewords near its first segment, the other
side all near its second, and such a pair always meets in a key of two
codeword indices. Every meeting is then checked on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import component_labels
from pricelens.llm.xxh64 import hash_slices
from pricelens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Texts are fingerprinted in pieces of about so many bytes at a time.
PIECE_BYTES = 1 << 20

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_BITS, GOLAY_CHECK_BITS = 23, 11
#: Lowest bit and width of the fingerprint's three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_LOWER_AND_SPACES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_LANE = np.uint64(0x0101010101010101)


def text_fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of UTF-8 texts as unsigned 64-bit integers.

    Words are lower-cased in ASCII only. A text of fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    joined = b"\n" + b"\n".join(t.translate(_LOWER_AND_SPACES) for t in texts) + b"\n"
    while b"  " in joined:
        joined = joined.replace(b"  ", b" ")
    characters = np.frombuffer(joined, np.uint8)
    gap = (characters == 32) | (characters == 10)
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    owner = np.searchsorted(np.flatnonzero(characters == 10), starts) - 1
    words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(words) - words
    place = np.arange(len(starts)) - first[owner]
    begins = np.flatnonzero((place == 0) | (place + shingle_words <= words[owner]))
    last = np.minimum(begins + shingle_words, (first + words)[owner[begins]]) - 1
    hashes = hash_slices(joined, starts[begins], ends[last] - starts[begins], HASH_SEED)
    shingles = np.bincount(owner[begins], minlength=len(texts))
    return _majority_bits(hashes, shingles)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes, the bits set in over half of them.

    Eight bit positions are counted at once in the bytes of a 64-bit sum, over
    at most 255 hashes so that no byte overflows.
    """
    result = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    sizes = sizes[filled]
    run_starts = np.cumsum(sizes) - sizes
    parts = (sizes + 254) // 255
    first_part = np.cumsum(parts) - parts
    part_starts = np.repeat(run_starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts))
    bits = np.zeros(len(filled), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANE, part_starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_part, axis=0)
        for byte, most in enumerate((2 * counts > sizes[:, None]).T):
            bits |= most.astype(np.uint64) << np.uint64(8 * byte + shift)
    result[filled] = bits
    return result


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // PIECE_BYTES)) + 1 if texts else []
            edges = [0, *cuts, len(texts)]
            found = [text_fingerprints(texts[a:b], shingle_words) for a, b in zip(edges, edges[1:], strict=False) if a < b]
            bits = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint long"
    )


@lru_cache(1)
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word the index (12 information bits) of its nearest codeword."""
    remainders = []
    for bit in range(GOLAY_BITS):
        value = 1 << bit
        for high in range(bit, GOLAY_CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - GOLAY_CHECK_BITS)
        remainders.append(value)
    syndromes = np.zeros(1, np.uint16)
    for value in remainders:
        syndromes = np.concatenate([syndromes, syndromes ^ np.uint16(value)])
    flips = [0] + [1 << i for i in range(GOLAY_BITS)]
    errors = np.zeros(1 << GOLAY_CHECK_BITS, np.uint32)
    patterns = np.unique([a | b | c for a in flips for b in flips for c in flips]).astype(np.uint32)
    errors[syndromes[patterns]] = patterns
    words = np.arange(1 << GOLAY_BITS, dtype=np.uint32)
    return ((words ^ errors[syndromes]) >> GOLAY_CHECK_BITS).astype(np.uint16)


def fuzzy_keys(bits: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Join keys of fingerprints, for the one side and for the other: (row, key) each."""
    nearest = nearest_codeword()
    exact, near = [], []
    for low, width in SEGMENTS:
        segment = (bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        around = np.sort(np.stack([nearest[segment]] + [nearest[segment ^ (1 << i)] for i in range(width)], axis=1), axis=1)
        new = np.concatenate([np.ones((len(bits), 1), bool), around[:, 1:] != around[:, :-1]], axis=1)
        rows, places = np.nonzero(new)
        exact.append(nearest[segment].astype(np.int64))
        near.append((rows, around[rows, places].astype(np.int64)))
    left, right = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        rows, codes = near[a]
        left.append((rows, pair << 24 | codes << 12 | exact[b][rows]))
        rows, codes = near[b]
        right.append((rows, pair << 24 | exact[a][rows] << 12 | codes))
    return tuple(tuple(map(np.concatenate, zip(*side, strict=True))) for side in (left, right))


def _keyed(distinct: DataFrame, side: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            rows, keys = fuzzy_keys(bits.view(np.uint64))[side]
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(bits[rows])], ["key", f"f{side}"])

    return distinct.mapInArrow(run, f"key int, f{side} long")


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """All pairs (``a`` < ``b``) of distinct ``fingerprint`` values that differ in one to ``MAX_BITS`` bits."""
    close = F.bit_count(F.col("f0").bitwiseXOR(F.col("f1"))).between(1, MAX_BITS)
    pairs = _keyed(distinct, 0).join(_keyed(distinct, 1), "key").filter(close)
    return pairs.select(F.least("f0", "f1").alias("a"), F.greatest("f0", "f1").alias("b")).distinct()


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group. Documents with equal fingerprints are joined as
    one before any pairs are formed, so groups of exact copies cost nothing
    extra. Texts without words share fingerprint 0 and are linked like others.
    Rows are kept as they are, also repeated ones; a group without any
    ``doc_id`` has a null ``component_id``.
    """
    marked = materialize(fingerprints(documents, shingle_words), "simhash-documents")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    linked = component_labels(close_fingerprints(distinct.select("fingerprint")))
    labelled = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    labelled = materialize(labelled, "simhash-labels")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(labelled.join(smallest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
