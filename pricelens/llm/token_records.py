"""Token ids in length-delimited binary files with an offset index.

Layout of a file: one record after another, each

    8 bytes   length of the payload
    4 bytes   masked checksum of the length
    n bytes   payload: doc_id (8 bytes, signed), then token ids of 2 or 4 bytes
    4 bytes   masked checksum of the payload
    1 byte    line feed

All numbers are little-endian. Ids take 2 bytes when the vocabulary fits. The
checksum is CRC-32, rotated and offset so that checksummed data may itself hold
checksums. Spark's own writer places the files, so they appear whole or not at
all, on any file system. Beside them, a Parquet index in ``_index`` says where
each record lies, for reading in any order.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.batches import in_pieces

#: Encoded words, and runs of letters, that a worker remembers before it starts afresh: some 300 MB.
REMEMBERED_WORDS = 1_000_000
#: How a tokenizer of this kind splits words, as its file states it, and the mark on a word's last piece.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: The same rule for lower-cased words of ASCII and the accented letters of Latin-1.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_RUN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Runs encoded at a time.
RUNS_TOGETHER = 1000
#: Bytes of text for one file. Its ids take less, so every file can be read as a whole.
FILE_BYTES = 1 << 28
#: Stands for a null doc_id in a file.
NO_ID = -(2**63)

#: Formats around and at the start of a payload.
HEAD, TAIL, ID = "<QI", "<IB", "<q"
HEAD_BYTES, TAIL_BYTES, ID_BYTES = map(struct.calcsize, (HEAD, TAIL, ID))

INDEX_SCHEMA = (
    "file string, record long, offset long, length long, doc_id long, n_tokens long, ids_crc32 long, tokens_before long"
)


def masked(checksum: int) -> int:
    """The stored form of a CRC-32: rotated right by 15 bits, plus a constant."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its closing line feed."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), payload, struct.pack("<I", masked(zlib.crc32(payload)))))


def frames(content: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Offset and payload of each record of a file; raises if a checksum doesn't hold."""
    at = 0
    while at < len(content):
        length, check = struct.unpack_from(HEAD, content, at)
        if check != masked(zlib.crc32(content[at : at + 8])):
            raise ValueError(f"damaged record length at byte {at}")
        payload = content[at + HEAD_BYTES : at + HEAD_BYTES + length]
        if struct.unpack_from(TAIL, content, at + HEAD_BYTES + length)[0] != masked(zlib.crc32(payload)):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += HEAD_BYTES + length + TAIL_BYTES


def _is_latin(word: str) -> bool:
    """Whether ``LATIN_RUN`` splits a word as the tokenizer does; special tokens in it must stay whole."""
    return (word.isalpha() and word.isascii() or LATIN_WORD.fullmatch(word) is not None) and "<|" not in word


class WordEncoder:
    """Encodes texts word by word, remembering words.

    For tokenizers that never merge across white space, as those that drop it.
    A text's ids are then its words' ids in a row, and a frequent word is
    encoded once. A tokenizer with ``SPLIT_RULE`` also cuts words into runs of
    letters or signs and single digits. For words of Latin letters the runs are
    remembered, which are fewer than the words with all their punctuation, and
    new ones are encoded many at a time: the last id of each tells where it ends.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {"": b""}
        self.runs: dict[str, bytes] = {}
        rules = json.loads(self.tokenizer.to_str())
        self.in_runs = json.dumps(SPLIT_RULE) in json.dumps(rules["pre_tokenizer"]) and rules["model"].get("end_of_word_suffix") == WORD_END
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width`` bytes."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        if len(self.runs) > REMEMBERED_WORDS:
            self.runs = {}
        known, runs = self.known, self.runs
        new = set().union(*split).difference(known)
        latin = {word: LATIN_RUN.findall(word.lower()) for word in new if self.in_runs and _is_latin(word)}
        self._learn_runs(list(set().union(*latin.values()).difference(runs)))
        for word, found in latin.items():
            known[word] = runs[found[0]] if len(found) == 1 else b"".join([runs[run] for run in found])
        other = list(new.difference(latin))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, f"<u{self.width}").tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn_runs(self, new: list[str]) -> None:
        parts = [new[at : at + RUNS_TOGETHER] for at in range(0, len(new), RUNS_TOGETHER)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, f"<u{self.width}")
            ends = ((np.flatnonzero(self.is_last[ids]) + 1) * self.width).tolist()
            content = ids.tobytes()
            self.runs.update((run, content[a:b]) for run, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordEncoder(path)


def write_records(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) to record files under ``path``; return the index.

    Each sequence closes with ``end_id``. Records lie in ascending ``doc_id``
    order, through the files in order of their numbers; a null ``doc_id`` comes
    first, and rows with equal ``doc_id`` are in any order. Null text counts as
    empty. ``tokenizer_path`` is read on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            keys = [NO_ID if k is None else k for k in batch.column("doc_id").to_pylist()]
            ids = [i for piece in in_pieces(batch.column("text").to_pylist()) for i in encoder.encode(piece)]
            records = [frame(struct.pack(ID, k) + i + end) for k, i in zip(keys, ids, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    order = [F.col("doc_id").asc(), F.xxhash64("text").asc()]
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, *order).sortWithinPartitions(*order)
    records = ordered.mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.text(path)
    return write_index(documents.sparkSession, path, _encoder(tokenizer_path).width)


def write_index(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read every record file under ``path``, check it, and write and return the index.

    One row per record: ``file``, ``record`` (its place in the file), ``offset``
    and ``length`` in bytes, ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids
    as 32-bit integers) and ``tokens_before`` (in the same file).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, before = [], 0
                for record, (offset, payload) in enumerate(frames(memoryview(content.as_buffer()))):
                    (key,) = struct.unpack_from(ID, payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=ID_BYTES)
                    size = HEAD_BYTES + len(payload) + TAIL_BYTES
                    check = zlib.crc32(ids.astype("<u4"))
                    rows.append((name.as_py(), record, offset, size, None if key == NO_ID else key, len(ids), check, before))
                    before += len(ids)
                if rows:
                    columns = zip(*rows, strict=True)
                    kinds = [pa.string()] + [pa.int64()] * 7
                    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files.select("path", "content").mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{path}/_index")
    return spark.read.parquet(f"{path}/_index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start`` to the index: the number of ids in all records before this one."""
    number = F.regexp_extract("file", r".*part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(files, "file").withColumn("start", F.col("file_start") + F.col("tokens_before")).drop("file_start")


def read_records(index: DataFrame, width: int) -> DataFrame:
    """The sequences that rows of the index point to, in the rows' order: ``doc_id``, ``ids``.

    Only the named byte ranges are read, so a shuffled or sampled index gives a
    shuffled or sampled read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        open_files: dict[str, pa.NativeFile] = {}
        for batch in batches:
            keys, found = [], []
            for row in batch.to_pylist():
                name = row["file"]
                if name not in open_files:
                    system, place = fs.FileSystem.from_uri(name.replace("file:/", "file:///", 1) if ":///" not in name else name)
                    open_files[name] = system.open_input_file(place)
                ((_, payload),) = frames(memoryview(open_files[name].read_at(row["length"], row["offset"])))
                keys.append(row["doc_id"])
                found.append(np.frombuffer(payload, f"<u{width}", offset=ID_BYTES).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return index.select("file", "offset", "length", "doc_id").mapInArrow(run, "doc_id long, ids array<int>")
