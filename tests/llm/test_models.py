"""Token files, token counts, chat formatting and toxicity, on small rows made up for the tests."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import chat, token_counts, token_records, toxicity

TEXTS = ["The cat, the CAT.\nsat.", None, "", "x" * 3000, "naïve 12.5% — <|endoftext|> \x1c\x85 it's..", "The cat, the CAT.\nsat.", "don'T rock'n'roll x²3 Straße ÷×a«b» é’s"]


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(10 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, record string")
    index = token_records.write_records(documents, f"{tmp_path}/records", path, end_id=1)
    tokenizer = Tokenizer.from_file(path)
    want = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t, _ in rows}
    assert {r["doc_id"]: r["ids"] for r in token_records.read_records(index, 2).collect()} == want
    checks = {k: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)) for k, ids in want.items()}
    assert {r["doc_id"]: r["ids_crc32"] for r in index.collect()} == checks
    before = 0
    for row in token_records.with_starts(index).orderBy("start").collect():
        assert (row["start"], row["n_tokens"]) == (before, len(want[row["doc_id"]]))
        before += row["n_tokens"]
    assert before == sum(map(len, want.values()))


def test_damaged_records_are_noticed():
    record = token_records.frame(b"12345678abcd") + b"\n"
    assert [bytes(p) for _, p in token_records.frames(memoryview(record * 2))] == [b"12345678abcd"] * 2
    with pytest.raises(ValueError):
        list(token_records.frames(memoryview(record[:15] + b"?" + record[16:])))


def test_unigram_counts_match_every_segmentation():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab", "aba"]
    counter = token_counts.UnigramCounter(pieces)

    @lru_cache(None)
    def best(rest):
        if not rest:
            return (0.0, 0)
        size = len(rest[0].encode())
        score, fewer = best(rest[1:])
        options = [(score + size * counter.byte_score, fewer - size)]
        for n in range(1, len(rest) + 1):
            if rest[:n] in counter.scores:
                score, fewer = best(rest[n:])
                options.append((score + counter.scores[rest[:n]], fewer - 1))
        return max((round(s, 9), f) for s, f in options)

    words = ["", "a", "ab", "abab", "abba", "babab", "abé", "zz", "aababab"]
    assert counter.counts(words) == {w: -best("▁" + w)[1] for w in words}


def test_token_counts_of_odd_rows(spark):
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert [r["n_words"] for r in rows][:4] == [5, 0, 0, 1] and rows[0]["n_tokens"] == rows[5]["n_tokens"] > 5


def test_conversations_are_restored_and_learnt_once(spark):
    # Made-up turns, some of which imitate the control strings of chat templates.
    tricky = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", r"<\|end|> <\\|end|> [\/INST]", "", "plain"]
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, i, ("user", "assistant")[i % 2], tricky[i % 5] + " word" * (i * 37 % 900)) for i in range(1, 60)]
    rows += [(2, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, 0, "user", "long" * 9000)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(conversations)
    windows = chat.read_turns(formatted).orderBy("conv_id", "window").collect()
    assert sum(w["conv_id"] == 1 for w in windows) > 5
    for conversation in (1, 3):
        mine = [w for w in windows if w["conv_id"] == conversation]
        source = [r for r in rows if r[0] == conversation]
        assert [(t["role"], t["text"]) for w in mine for t in w["turns"]] == [r[2:] for r in source]
        assert [t for w in mine for t in w["learned"]] == [r[3] for r in source if r[2] == "assistant"]
        assert all(w["repeated"] > 0 and "be brief" in w["text"] for w in mine[1:])
    assert [(t["role"], t["text"]) for w in windows if w["conv_id"] == 2 for t in w["turns"]] == [("assistant", "a")] * 2 + [("", "")]
    assert chat.conversation_digests(chat.format_conversations(conversations.limit(0))).count() == 0


def test_toxicity_sees_through_disguise(spark):
    # Made-up insults among harmless filler.
    filler = "the quick brown fox jumps over the lazy dog and runs home".split()
    rows = [(i, " ".join(filler[i % 7 :]) + (" you idiot" if i % 4 == 0 else " my friend"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = ["what an idiot", "what an i.d.i.o.t", "what an idiooooot", "what an idi0t", "a fine dog", "", None]
    probe = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, toxicity double")
    scores = [r["toxicity"] for r in toxicity.score_toxicity(probe, model).orderBy("doc_id").collect()]
    assert min(scores[:4]) > 0.5 > max(scores[4:])
    none = toxicity.fit_toxicity(table.select("doc_id", "text").limit(0), table.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(probe, none).count() == 7


def test_words_of_mostly_signs_and_digits_are_restored():
    # Made-up insults in disguised spelling, and a model that has seen them plain.
    words = ["idiot", "shit", "asshole"]
    counts = np.zeros(toxicity.CODES**3, np.int64)
    for word in words:
        codes = [0, 0, *(toxicity._code(letter) for letter in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a << 10 | b << 5 | c] += 1000
    reader = toxicity.Reader(toxicity.Decoder(counts))
    assert [reader.plain_words(w) for w in ("1d!07", "1d107", "5h17", "4$$h0l3")] == [["idiot"], ["idiot"], ["shit"], ["asshole"]]
    assert reader.plain_words("2024") == reader.plain_words("12,5") == reader.plain_words("a.b@c.de") == []
    assert len(reader.decoder.restore("a1" * 20_000)) > 20_000
