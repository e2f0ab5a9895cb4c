"""Token counts under a unigram model, without encoding texts.

A ranked vocabulary is read as a unigram model by Zipf's law: the piece of rank
``r`` has a probability in proportion to ``1 / (r + 1)``. A word's tokens are
those of its most probable segmentation.

The forward scores of a word (the best segmentation of each of its prefixes)
depend on that prefix alone, so words that begin alike share them. Each task
takes its new distinct words in sorted order, which walks their trie depth
first: the scores of the branch stay on a stack, a word adds those of its own
part only, and its last entry gives its count. Counts are remembered from batch
to batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import in_pieces

WORD_START = "▁"
#: Counted words that a worker remembers, before it starts afresh.
REMEMBERED_WORDS = 500_000


class UnigramCounter:
    """Counts the tokens of words; ``pieces`` are in order of rank, the most frequent first.

    A character that is no piece costs one token for each of its UTF-8 bytes.
    Of equally probable segmentations the one with fewer tokens counts.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        ranked = list(pieces)
        total = log(sum(1 / (rank + 1) for rank in range(len(ranked))))
        self.scores = {piece: -log(rank + 1) - total for rank, piece in enumerate(ranked)}
        self.byte_score = -log(len(ranked) + 1) - total
        self.longest = max(map(len, ranked), default=1)

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of tokens of each distinct word, the word-start mark included."""
        scores, longest, byte_score = self.scores.get, self.longest, self.byte_score
        best: list[tuple[float, int]] = [(0.0, 0)]  # (score, minus tokens) of each prefix of the branch
        before, result = "", {}
        for word in sorted(set(words)):
            marked = WORD_START + word
            shared, most = 0, min(len(before), len(marked))
            while shared < most and before[shared] == marked[shared]:
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                score, fewer = best[end - 1]
                top = (score + size * byte_score, fewer - size)
                for start in range(max(0, end - longest), end):
                    piece = scores(marked[start:end])
                    if piece is not None:
                        score, fewer = best[start]
                        top = max(top, (score + piece, fewer - 1))
                best.append(top)
            result[word] = -best[-1][1]
            before = marked
        return result


def ranked_pieces(model_path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, best score first."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))]


@lru_cache(1)
def _counter(model_path: str) -> tuple[UnigramCounter, dict[str, int]]:
    return UnigramCounter(ranked_pieces(model_path)), {}


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``documents``.

    Words lie between white space; null and empty texts have none. Rows are
    counted where they are, without a shuffle. ``model_path`` is read on every
    executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(model_path)
        for batch in batches:
            sizes, totals = [], []
            for piece in in_pieces(batch.column("text").to_pylist()):
                split = [text.split() for text in piece]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known.update(counter.counts({word for words in split for word in words if word not in known}))
                sizes += map(len, split)
                totals += [sum(map(known.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")
