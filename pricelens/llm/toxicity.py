"""Toxicity scores that see through disguised spelling.

Writers disguise words: digits and signs for letters ("1d10t"), separators
between letters ("i.d.i o t"), drawn-out letters ("idioooot"). Reading a
disguised word is decoding a noisy channel: each character written may stand
for a few letters or for nothing, at a cost, and a character language model of
the corpus says which letters are likely in a row. The cheapest path through
that lattice (Viterbi) is the restored word. Plain words have a single path and
are taken as they are.

Restored texts are scored by a logistic regression on their words and word
beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

#: What a written character may stand for, besides itself if it is a letter.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Costs (negative log-probabilities) of channel steps. A letter is more likely to be one too many in a longer run.
SUBSTITUTE, DROP_SIGN, DROP_DIGIT, DROP_SECOND, DROP_MORE, NEW_WORD = 1.0, 1.0, 12.0, 8.0, 0.5, 4.0
#: A run of so many single characters is read as spaced-out words.
SPACED_RUN = 3
#: Lengths of word beginnings that are features, besides whole words.
BEGINNINGS = (3, 4, 5)

#: Most labelled documents that the classifier is fitted on, and most features it weighs.
MAX_TRAINING_ROWS, MAX_FEATURES, MIN_FEATURE_ROWS = 20_000, 4_000, 5
REMEMBERED_WORDS = 500_000

#: The language model knows 31 characters, and 0 for everything between words.
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
OTHER_LETTER, CODES = 27, 32

_TO_CODE = bytes(
    ALPHABET.index(chr(b).lower()) + 1 if chr(b).lower() in ALPHABET and b < 128 else OTHER_LETTER if b >= 128 else 0
    for b in range(256)
)
_EDGES = " .,;:?\"'`´“”„«»#%&*-_=~/\\<>[]{}()^"
_TRAILING_SIGNS = re.compile(r"([^\w\s])\1{2,}$")
#: A letter, or a sign in the place of one.
_LETTER_LIKE = re.compile(r"[^\W\d_]|[@$!|+(](?=.)")
_DRAWN_OUT = re.compile(r"(.)\1\1")


def trigram_counts(documents: DataFrame) -> np.ndarray:
    """How often each three characters follow one another in all texts, as a flat array.

    Each task counts its own texts, so only sums of a fixed size are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES**3, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                codes = np.frombuffer(b"\0" + (text.as_py() or b"").translate(_TO_CODE) + b"\0", np.uint8).astype(np.uint16)
                total += np.bincount(codes[:-2] << 10 | codes[1:-1] << 5 | codes[2:], minlength=CODES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["trigram", "n"])

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    counts = np.zeros(CODES**3, np.int64)
    for row in texts.mapInArrow(run, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return counts


@dataclass
class Decoder:
    """Restores disguised words with a trigram model of characters."""

    counts: np.ndarray
    costs: list = field(init=False)

    def __post_init__(self) -> None:
        counts = self.counts.reshape(CODES, CODES, CODES).astype(float)
        pairs = counts.sum(axis=0) + 1.0
        follow = pairs / pairs.sum(axis=1, keepdims=True)
        smooth = (counts + 5.0 * follow[None]) / (counts.sum(axis=2, keepdims=True) + 5.0)
        self.costs = (-np.log(smooth)).tolist()

    def restore(self, written: str) -> str:
        """The most likely intended text; words are set apart by single spaces.

        Each path keeps its last letters and the path before them, so the time
        grows in proportion to the length.
        """
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        run = 0
        for at, character in enumerate(written):
            run = run + 1 if at and written[at - 1] == character else 1
            drawn_out = run > 2 or written[at + 1 : at + 2] == character == written[at - 1 : at]
            letters = [(character, 0.0)] if character.isalpha() else []
            letters += [(letter, SUBSTITUTE) for letter in STANDS_FOR.get(character, "")]
            following: dict[tuple[int, int], tuple[float, tuple]] = {}

            def reach(state: tuple[int, int], cost: float, path: tuple, following: dict = following) -> None:
                if state not in following or cost < following[state][0]:
                    following[state] = (cost, path)

            for (first, second), (cost, path) in paths.items():
                if not character.isalpha():
                    reach((first, second), cost + (DROP_DIGIT if character.isdigit() else DROP_SIGN), path)
                elif path and path[1][-1] == character:
                    reach((first, second), cost + (DROP_MORE if drawn_out else DROP_SECOND), path)
                for letter, price in letters:
                    code = _code(letter)
                    reach((second, code), cost + price + self.costs[first][second][code], (path, letter))
                    if second:
                        gap = cost + price + NEW_WORD + self.costs[first][second][0] + self.costs[second][0][code]
                        reach((0, code), gap, (path, " " + letter))
            paths = following or paths
        _, path = min(((cost + self.costs[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda found: found[0])
        found = []
        while path:
            path, letters = path
            found.append(letters)
        return "".join(reversed(found))


def _code(letter: str) -> int:
    return _TO_CODE[ord(letter)] if ord(letter) < 128 else OTHER_LETTER


class Reader:
    """Splits texts into restored words and looks up what each word contributes."""

    def __init__(self, decoder: Decoder, known: dict[str, int] | None = None) -> None:
        self.decoder, self.known = decoder, known
        self.words: dict[str, tuple] = {}

    def plain_words(self, word: str) -> list[str]:
        """The word or words meant by one written word, in lower case."""
        word = _TRAILING_SIGNS.sub("", word.lower()).rstrip("!").strip(_EDGES)
        if word.isalpha() and not _DRAWN_OUT.search(word):
            return [word]
        if not _LETTER_LIKE.search(word) or "@" in word[1:-1] and "." in word:
            return []  # numbers and addresses are no disguised words
        return self.decoder.restore(word).split()

    def features(self, word: str) -> tuple:
        """Features of a written word: all of them, or the numbers of those in ``known``."""
        found = self.words.get(word)
        if found is None:
            names = {name for plain in self.plain_words(word) for name in _names(plain)}
            found = tuple(names) if self.known is None else tuple(self.known[n] for n in names if n in self.known)
            self.words[word] = found
        return found

    def text_features(self, text: str) -> set:
        """The distinct features of a text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words = text.split()
        found = {feature for word in set(words) for feature in self.features(word)}
        single = bytes(len(word) == 1 for word in words)
        if b"\1" * SPACED_RUN in single:
            for run in re.finditer(b"\1{%d,}" % SPACED_RUN, single):
                found.update(f for w in self.plain_words("".join(words[run.start() : run.end()])) for f in self.features(w))
        return found


def _names(word: str) -> Iterable[str]:
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """A fitted scorer: character counts of the corpus, and a weight for each feature."""

    trigrams: np.ndarray
    weights: dict[str, float]
    bias: float


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a scorer on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    The language model counts every text. The classifier learns from at most
    ``MAX_TRAINING_ROWS`` labelled documents, chosen by a hash of their id, and
    weighs the ``MAX_FEATURES`` features that tell most. Null labels are left
    out. Without any toxic or any harmless example every text scores the share
    of toxic examples.
    """
    trigrams = trigram_counts(documents)
    chosen = labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = materialize(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS), "toxicity-labels")
    examples = materialize(documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"), "toxicity-examples")
    decoder = Decoder(trigrams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(decoder), (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
                seen[toxic].update(reader.text_features(text or ""))
        names = list(seen[0] | seen[1])
        columns = [pa.array(names, pa.string()), *(pa.array([side[n] for n in names], pa.int64()) for side in seen)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "harmless", "toxic"])

    totals = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    harmless, toxic = totals.get(0, 0), totals.get(1, 0)
    if not harmless or not toxic:
        share = (toxic + 0.5) / (harmless + toxic + 1)
        return ToxicityModel(trigrams, {}, log(share / (1 - share)) if harmless + toxic else -1.0)
    sums = examples.mapInArrow(count, "feature string, harmless long, toxic long").groupBy("feature")
    sums = sums.agg(F.sum("harmless").alias("h"), F.sum("toxic").alias("t")).filter(F.col("h") + F.col("t") >= MIN_FEATURE_ROWS)
    expected = (F.col("h") + F.col("t")) * (toxic / (harmless + toxic))
    surprise = F.pow(F.col("t") - expected, 2) / expected
    telling = sums.orderBy(surprise.desc(), "feature").limit(MAX_FEATURES).select("feature").collect()
    names = [row["feature"] for row in telling]
    known = {name: i for i, name in enumerate(names)}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(decoder, known)
        for batch in batches:
            marks = [sorted(reader.text_features(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(marks, pa.list_(pa.int32()))], ["toxic", "marks"])

    rows = examples.mapInArrow(mark, "toxic int, marks array<int>").collect()
    weights, bias = _logistic_regression([r["marks"] for r in rows], np.array([r["toxic"] for r in rows], float), len(names))
    return ToxicityModel(trigrams, {n: float(w) for n, w in zip(names, weights, strict=True) if w}, bias)


def _logistic_regression(marks: list[list[int]], toxic: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent with momentum.

    The rarer class counts more, by the root of how much rarer it is, so that a
    score of one half is a fair line between the two.
    """
    rarity = np.sqrt((len(toxic) - toxic.sum()) / toxic.sum())
    importance = np.where(toxic == 1, rarity, 1.0)
    rows = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    columns = np.fromiter((f for m in marks for f in m), np.int64, len(rows))
    weights, bias, speed, bias_speed = np.zeros(n_features), -1.0, np.zeros(n_features), 0.0
    scale = 1.0 / np.sqrt(np.bincount(columns, minlength=n_features) + 10.0)
    for _ in range(300):
        raw = bias + np.bincount(rows, weights[columns] * scale[columns], len(marks))
        error = importance * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic)
        slope = np.bincount(columns, error[rows], n_features) * scale + 0.01 * weights
        speed, bias_speed = 0.9 * speed - 0.1 * slope, 0.9 * bias_speed - 0.5 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights * scale, float(bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), score: str = "toxicity"
) -> DataFrame:
    """The columns ``keep`` of every row, and its toxicity (0 to 1) in a column named ``score``.

    Only the column ``text`` is looked at; null counts as empty.
    """
    names = list(model.weights)
    weights, bias = [model.weights[n] for n in names], model.bias
    decoder, known = Decoder(model.trigrams), {name: i for i, name in enumerate(names)}
    kept = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(decoder, known)
        for batch in batches:
            raw = [bias + sum(weights[f] for f in reader.text_features(t or "")) for t in batch.column(0).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(raw, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], [*kept, score])

    schema = documents.select(*kept).schema.add(score, "double")
    return documents.select(F.col("text").alias("__text"), *kept).mapInArrow(run, schema)
