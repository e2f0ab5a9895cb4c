"""Corpus operators against brute force, on small rows made up for the tests."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pricelens.llm import decontamination, exact_dedup, mixing, personal_data, sharding, simhash
from pricelens.llm.components import component_labels
from pricelens.llm.text import without_white_space, word_count

DOCUMENT = "doc_id long, text string, source string, slot int"
ODD_TEXTS = [None, "", " \t\n", "a", "A b", "x" * 20_000, "the cat sat on the mat", "the  cat\nsat on the mat", "ñandú é ß"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated texts, a null id, a repeated row, and a column whose name operators use too."""
    rows = [(i, t, None if i % 3 else "s", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (None, "a", "s", 7), rows[3], rows[3]], DOCUMENT)


def test_words_and_white_space(spark, odd):
    for row in odd.select("text", word_count(F.col("text")).alias("n"), without_white_space(F.col("text")).alias("t")).collect():
        text = row["text"] or ""
        assert row["n"] == len(text.encode().split()) and row["t"] == "".join(text.split())


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).withColumn("a", sharding.shard_of(F.col("id"), [1, 1, 2])).withColumn("b", sharding.shard_of(F.col("id"), [1, 1, 2, 1]))
    rows = keys.collect()
    assert all(r["a"] == r["b"] or r["b"] == 3 for r in rows)
    share = [sum(r["a"] == s for r in rows) / 4000 for s in range(3)]
    assert share == pytest.approx([0.25, 0.25, 0.5], abs=0.04)
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [1, 0])


def test_slots_have_no_gaps(spark, odd):
    dealt = odd.drop("slot").withColumn("shard", sharding.shard_of(F.col("doc_id"), [1, 1])).repartition(3)
    rows = sharding.with_slots(dealt, "shard", ["doc_id"]).collect()
    assert len(rows) == 12
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.with_slots(dealt.limit(0), "shard", ["doc_id"]).count() == 0


def _filled(sizes, weights, budget, epochs):
    """Share the budget by weight, clamp, share the rest again."""
    capped, targets = {}, {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest = budget - sum(capped.values())
        targets = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: sizes[s] * epochs for s in free if targets[s] > sizes[s] * epochs}
        if not over:
            return targets | capped
        capped |= over


def test_mix_meets_water_filled_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "a", "b", "b", "b", "b", "b", "c"]), rng.randint(1, 50), 0) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long, times int").drop("times")
    weights = {None: 5.0, "a": 4.0, "b": 1.0, "c": 3.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in weights}
    want = _filled(sizes, weights, sum(sizes.values()), 3)
    got = mixing.with_repetitions(documents, mixing.source_shares(documents, table)).collect()
    assert len(got) == 1500 and max(r["times"] for r in got) == 3
    for source, target in want.items():
        mine = [r for r in got if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(target)
        assert sum(r["times"] * r["size"] for r in mine) == pytest.approx(target, abs=25.5)


def test_mix_of_odd_and_no_rows(spark, odd):
    documents = odd.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weights = spark.createDataFrame([("s", 1.0), (None, 1.0)], "source string, weight double")
    assert mixing.with_repetitions(documents, mixing.source_shares(documents, weights)).count() == 12
    none = documents.limit(0)
    assert mixing.with_repetitions(none, mixing.source_shares(none, weights)).count() == 0


def _weak_hash(block, seed):
    """A hash with many collisions for the first seeds."""
    return F.xxhash64(F.lit(seed), block) % (5 if seed < 2 else 2**60)


@pytest.mark.parametrize("block_hash", [exact_dedup._seeded_hash, _weak_hash])
def test_identities_are_equal_for_equal_texts_only(spark, odd, block_hash):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(150)]
    more = spark.createDataFrame([(100 + i, t, "s", 1) for i, t in enumerate(texts)], DOCUMENT)
    rows = odd.unionByName(more).withColumn("kept_text", F.coalesce("text", F.lit("")))
    got = exact_dedup.text_identities(rows, "text", block_bytes=2, block_hash=block_hash).collect()
    assert len(got) == 162
    pairs = {(r["kept_text"], r["identity"]) for r in got}
    assert len(pairs) == len({t for t, _ in pairs}) == len({i for _, i in pairs})


def test_longest_original_stays(spark):
    rows = [(5, "ab"), (3, "a b"), (2, "a b"), (9, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", F.length("text").alias("n_chars"), without_white_space(F.col("text")).alias("text")
    )
    got = exact_dedup.choose_copies(exact_dedup.text_identities(documents, "text")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got} == {
        (5, 2, 3, False), (3, 2, 3, False), (2, 2, 3, True), (9, 9, 1, True)
    }
    twice = exact_dedup.choose_copies(exact_dedup.text_identities(documents.union(documents), "text")).collect()
    assert sorted(r["doc_id"] for r in twice if r["kept"]) == [2, 9] and len(twice) == 8


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, odd):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(200)) for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.01 else "zz" for w in b.split()) for b in base for _ in range(6)]
    documents = odd.unionByName(spark.createDataFrame([(50 + i, t, "s", 1) for i, t in enumerate(texts)], DOCUMENT))
    rows = documents.collect()
    prints = [_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None) for g in set(group)}
    want = sorted((str(r["doc_id"]), p, smallest[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_copies(documents).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, r["component_id"]) for r in got) == want
    assert len(set(smallest.values())) < len(set(prints))
    assert simhash.near_copies(documents.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(60, i) for i in range(1, 50)] + [(7, 7), (200, 200), (None, 3)]
    got = dict(map(tuple, component_labels(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in [60, *range(1, 50)]} | {200: 200}


# Made-up questions.
QUESTION = "Anna has 12 apples and gives 5 kg of them to Ben, who then eats 12 pears before dinner with his sister"
ASKED_AGAIN = "Carla has 30 apples and gives 9 kg of them to Dora, who then eats 30 pears before dinner with his sister"
INCONSISTENT = "Carla has 30 apples and gives 9 kg of them to Dora, who then eats 31 pears before dinner with his sister"


def test_benchmark_items_are_found_also_with_other_figures(spark):
    filler = "some words that stand before and after it. "
    texts = [filler + QUESTION + " " + filler, filler + ASKED_AGAIN, INCONSISTENT, filler * 5, None, "", "Short item"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    got = decontamination.find_benchmark_items(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in got} == {(0, 1, False), (1, 1, True), (6, 2, False)}
    assert decontamination.find_benchmark_items(documents, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(documents.limit(0), benchmark).count() == 0


def _found_items(spark, texts, items):
    """The numbers of the texts and items that match, and whether figures or names differ."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"], r["changed"]) for r in decontamination.find_benchmark_items(documents, benchmark).collect()}


def test_benchmark_items_are_found_in_capitals_and_in_lower_case(spark):
    texts = ["BEFORE IT " + QUESTION.upper(), QUESTION.lower(), ASKED_AGAIN.upper().replace("CARLA", "ANNA").replace("DORA", "BEN")]
    # Names in every window of a made-up question.
    named = "Did Anna meet Ben or Carla in Rome before Dora saw Emil and Fritz in Paris?"
    assert _found_items(spark, [*texts, named.lower()], [QUESTION, named]) == {(0, 0, False), (1, 0, False), (2, 0, True), (3, 1, False)}


def test_benchmark_items_are_found_with_longer_numbers_and_names(spark):
    # Made-up questions.
    loaves = "A baker sells 2 loaves to each of 6 people who come in. How many are sold?"
    trip = "On Monday Anna drives 6 miles to see Ben, and then Anna and Ben walk 2 miles to the lake"
    texts = [
        "Try this. " + loaves.replace("2", "2.50").replace("6", "1,200"),
        trip.replace("Anna", "Mary Ann Smith").replace("Ben", "Jean-Luc"),
    ]
    assert _found_items(spark, texts, [loaves, trip]) == {(0, 0, True), (1, 1, True)}


def test_benchmark_items_with_few_plain_words_match_word_for_word_only(spark):
    items = ["Who wrote Hamlet?", "1 2 3 5 8 13 21 34 55 89 144 233"]
    texts = ["She wrote Letters", "rows 10 20 30 40 50 60 70 80 90 95 97 99 100", "ask who wrote\nHamlet", "so " + items[1]]
    assert _found_items(spark, texts, items) == {(2, 0, False), (3, 1, False)}


def test_numbers_keep_their_separators(spark):
    want = {
        "1,200 or 2.50kg, 1.234,5 and 7.": ["1,200", "or", "2.50kg", "1.234,5", "and", "7"],
        "1,2,3 12.05.2024 3rd 1234,5": ["1", "2", "3", "12", "05", "2024", "3rd", "1234,5"],
        "by Mary Ann\nSmith. Ben O'Neil, Éva 5": ["by", "Mary Ann\nSmith", "Ben O'Neil", "Éva", "5"],
    }
    texts = spark.createDataFrame([(text,) for text in want], "text string")
    read = decontamination._readings(F.col("text"))[decontamination.WRITTEN]
    assert {r["text"]: r["words"] for r in texts.select("text", read.alias("words")).collect()} == want


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = "é mail a.b@c.de_x@y.org, 10.0.0.256 1.2.3.4, card 4111 1111 1111 1111 or 4111 1111 1111 1112, +49 (30) 123-45678, "
    text += "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789"
    documents = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7" * 30_000 + "a" * 30_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r["personal_data"] for r in personal_data.find_personal_data(documents).collect()}
    assert rows[2] == rows[3] == rows[4] == []
    assert [(s["kind"], s["text"]) for s in rows[1]] == [
        ("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123-45678"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"),
    ]
    assert all(text[s["start"] : s["end"]] == s["text"] for s in rows[1])


def _found_data(spark, texts):
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    return {r["text"]: [(s["kind"], s["text"]) for s in r["personal_data"]] for r in rows}


def test_account_numbers_end_where_their_country_says(spark):
    # The account number is a published test value.
    number = "GB82WEST12345698765432"
    texts = [f"IBAN {number}{after}" for after in (" Please pay", " BIC ABCDEF", " 2024", "")]
    assert _found_data(spark, texts) == {text: [("iban", number)] for text in texts}


def test_context_words_count_on_both_sides(spark):
    # Made-up numbers.
    far = "123-45-6789 is a number that stands a long way before SSN"
    want = {"123-45-6789 is my SSN": [("ssn", "123-45-6789")], "my SSN is 123-45-6789": [("ssn", "123-45-6789")], far: []}
    assert _found_data(spark, list(want)) == want
