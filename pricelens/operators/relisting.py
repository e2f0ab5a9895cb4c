"""Phones that a seller offers again under a new item id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

MIN_SIMILARITY_PERCENT = 85
MICROSECONDS_PER_DAY = 86_400_000_000


def relisted(listings: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Link each listing to the ended one of the same seller that it repeats.

    ``listings`` has one row per ``item_id`` with ``seller_username``,
    ``title``, ``price``, ``first_fetch`` and ``last_fetch``. Titles are compared
    as sets of words; the most similar earlier listing counts, then the one
    that ended last.

    Listings are never paired to find this. Similar titles become equal when the
    few words that they don't share are left out, and the listings of equal
    titles are gone through in order of time. Only titles so long that this
    leaves too many choices are joined: they share one of their few rarest words.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    offers = listings.dropna(subset=["seller_username"]).select(
        "item_id", "seller_username", "price", F.unix_micros("first_fetch").alias("first"), F.unix_micros("last_fetch").alias("last"), words.alias("words")
    )
    offers = materialize(offers.filter(F.size("words") > 0), "relisting-offers")
    same = materialize(_same_words(offers), "relisting-same")
    found = same.unionByName(_similar_words(offers, same.select("item_id"), min_percent))
    return found.select(
        "item_id", "seller_username", F.col("original.item_id").alias("original_item_id"), "similarity",
        ((F.col("first") - F.col("original.last")) / MICROSECONDS_PER_DAY).alias("gap_days"),
        (F.col("price") - F.col("original.price")).alias("price_change"),
    )


def _hashed(value: Column) -> Column:
    return F.struct(F.xxhash64(value, F.lit(1)).alias("x"), F.xxhash64(value, F.lit(2)).alias("y"))


def _without(key: Column, word: Column) -> Column:
    """``key`` less the hash of ``word``, or with it if it wasn't in there."""
    return F.struct(key["x"].bitwiseXOR(word["x"]).alias("x"), key["y"].bitwiseXOR(word["y"]).alias("y"))


def _whole(hashes: Column) -> Column:
    """A 128-bit key of the seller and all words."""
    return F.aggregate(hashes, _hashed(F.col("seller_username")), _without)


def _same_words(offers: DataFrame) -> DataFrame:
    """Offers with an ended original of exactly the same words: the latest, found in order of time.

    Each offer is sent once to the others of its key, and only there split into its start and its end.
    """
    end = F.struct(F.col("last").isNull().alias("undated"), (-F.col("last")).alias("ago"), "item_id", "price")
    keyed = offers.select("item_id", "seller_username", "price", "first", "last", _whole(F.transform("words", _hashed)).alias("key")).repartition("key")
    events = keyed.withColumn("is_end", F.explode(F.array(F.lit(0), F.lit(1))))
    events = events.withColumns({"at": F.when(F.col("is_end") == 1, F.col("last")).otherwise(F.col("first")), "end": F.when(F.col("is_end") == 1, end)})
    until_now = Window.partitionBy("key").orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("latest", F.min("end").over(until_now)).filter("is_end = 0 AND latest IS NOT NULL").select(
        "item_id", "seller_username", "price", "first", F.lit(1.0).alias("similarity"),
        F.struct((-F.col("latest.ago")).alias("last"), "latest.item_id", "latest.price").alias("original"),
    )


def _similar_words(offers: DataFrame, settled: DataFrame, min_percent: int) -> DataFrame:
    """The most similar ended original of each offer that isn't ``settled``: alike but for up to two words, or with many words in common."""
    most_common = (3 * min_percent - 1) // max(100 - min_percent, 1)
    originals = offers.join(settled.withColumn("settled", F.lit(True)), "item_id", "left")
    close = materialize(_alike_in_part(originals), "relisting-close")
    long = originals.filter(F.size("words") > most_common)
    is_open = F.col("settled").isNull()
    few, many = _few_left_out(close.filter(is_open), close, min_percent, most_common), _many_in_common(long.filter(is_open), long, min_percent)
    best = few.unionByName(many).groupBy("item_id").agg(F.min("best").alias("best"))
    return offers.join(best, "item_id").select(
        "item_id", "seller_username", "price", "first", (-F.col("best.unlike")).alias("similarity"),
        F.struct((-F.col("best.ago")).alias("last"), "best.item_id", "best.price").alias("original"),
    )


def _alike_in_part(offers: DataFrame) -> DataFrame:
    """The offers that may be alike but for up to two words, one of them open and the other ended before it.

    Words are dealt into three parts by their hash. Two unlike words change two
    parts at most, so one part at least is the same in both titles. Only the
    earliest end and the latest start are kept for each part, never pairs.
    """

    def part(number: int) -> Column:
        return F.xxhash64("seller_username", F.lit(number), F.filter("words", lambda word: F.pmod(F.xxhash64(word), F.lit(3)) == number))

    start = F.when(F.col("settled").isNull(), F.col("first"))
    # An original without a known end counts as ended before all others.
    end = F.coalesce("last", F.lit(-(2**63)))
    dealt = offers.select("item_id", start.alias("start"), end.alias("end"), F.explode(F.array(*map(part, range(3)))).alias("part"))
    shared = dealt.groupBy("part").agg(F.min("end").alias("earliest_end"), F.max("start").alias("latest_start")).filter("earliest_end < latest_start")
    matched = dealt.join(shared, "part").filter("start > earliest_end OR end < latest_start")
    return offers.join(matched.select("item_id").distinct(), "item_id", "left_semi")


def _left_out(offers: DataFrame, min_percent: int, most_common: int) -> DataFrame:
    """Each offer with none, one or two of its words left out: how many are ``out`` and ``kept``, and a 128-bit ``key`` of seller and kept words."""

    def numbered(keys: Column, out: int) -> Column:
        return F.transform(keys, lambda key: F.struct(F.lit(out).alias("out"), key.alias("key")))

    offers = offers.withColumn("hashes", F.transform("words", _hashed))
    offers = offers.withColumn("whole", _whole(F.col("hashes")))
    one = F.transform("hashes", lambda w: _without(F.col("whole"), w))
    two = F.flatten(F.transform("hashes", lambda w, i: F.transform(F.slice("hashes", i + 2, F.size("hashes")), lambda v: _without(_without(F.col("whole"), w), v))))
    choices = []
    for out, keys in enumerate((F.array("whole"), one, two)):
        kept = F.size("words") - out
        fits = (kept > 0) & (kept <= most_common) & (kept * 100 >= (kept + out) * min_percent)
        choices.append(F.when(fits, numbered(keys, out)).otherwise(F.array().cast("array<struct<out:int,key:struct<x:bigint,y:bigint>>>")))
    rows = offers.select("item_id", "price", "first", "last", F.size("words").alias("size"), F.explode(F.concat(*choices)).alias("choice"))
    return rows.select("item_id", "price", "first", "last", "choice.*", (F.col("size") - F.col("choice.out")).alias("kept"))


def _few_left_out(offers: DataFrame, originals: DataFrame, min_percent: int, most_common: int) -> DataFrame:
    """The best original of each offer among those with up to ``most_common`` words in common, found in order of time."""
    end = F.struct((-F.col("last")).alias("ago"), "item_id", "price")
    ends = _left_out(originals, min_percent, most_common).select("key", F.col("last").alias("at"), F.lit(1).alias("is_end"), "out", end.alias("end"))
    starts = _left_out(offers, min_percent, most_common).select("key", F.col("first").alias("at"), F.lit(0).alias("is_end"), "out", "kept", "item_id")
    until_now = Window.partitionBy("key").orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = {f"end_{out}": F.min(F.when(F.col("out") == out, F.col("end"))).over(until_now) for out in range(3)}
    candidates = []
    for out, name in enumerate(latest):
        either = F.col("kept") + F.col("out") + out
        candidate = F.struct((-F.col("kept") / either).alias("unlike"), f"{name}.ago", f"{name}.item_id", f"{name}.price")
        candidates.append(F.when(F.col(name).isNotNull() & (F.col("kept") * 100 >= either * min_percent), candidate))
    found = starts.unionByName(ends, allowMissingColumns=True).withColumns(latest).filter("is_end = 0")
    return found.select("item_id", F.array_min(F.array(*candidates)).alias("best")).dropna(subset=["best"])


def _many_in_common(offers: DataFrame, originals: DataFrame, min_percent: int) -> DataFrame:
    """The best original of each offer, from a join on rare words."""
    rarity = originals.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    placed = originals.select("item_id", F.size("words").alias("size"), F.explode("words").alias("word")).join(rarity, "word")
    by_rarity = F.array_sort(F.collect_list(F.struct("uses", "word")))["word"]
    needed = F.ceil(F.col("size") * min_percent / 100).cast("int")
    leading = placed.groupBy("item_id", "size").agg(by_rarity.alias("ordered")).select("item_id", F.slice("ordered", F.lit(1), F.col("size") - needed + 1).alias("leading"))
    leading = materialize(leading, "relisting-words")

    keyed = originals.join(leading, "item_id").withColumn("word", F.explode("leading"))
    offer = offers.join(leading, "item_id").withColumn("word", F.explode("leading")).select("seller_username", "word", F.struct("*").alias("b"))
    original = keyed.select("seller_username", "word", F.struct("item_id", "price", "last", "words", "leading").alias("a"))
    common = F.size(F.array_intersect("a.words", "b.words"))
    either = F.size("a.words") + F.size("b.words") - common
    once = F.array_min(F.array_intersect("a.leading", "b.leading")) == F.col("word")
    pairs = offer.join(original, ["seller_username", "word"]).filter(F.col("a.last") < F.col("b.first"))
    pairs = pairs.filter(once & (common * 100 >= either * min_percent)).withColumn("similarity", common / either)
    order = F.struct((-F.col("similarity")).alias("unlike"), (-F.col("a.last")).alias("ago"), "a.item_id", "a.price")
    return pairs.groupBy("b.item_id").agg(F.min(order).alias("best"))
