"""Finding benchmark items in documents, also with other numbers and names.

Both sides are rewritten as templates: numbers, units after numbers, and names
(capitalised words) become typed placeholders. Windows of template words are
hashed and joined. Where enough of an item's windows lie in a document in one
line, the words behind the placeholders are compared: each number or name of
the item must stand for the same one throughout the match. A question asked
again with other figures keeps to that; a chance likeness doesn't, and only its
windows that are the same word for word count.

Capitals tell names only where both sides use them alike. So texts are read a
second time in lower case, where names are words like others, and an item is
found if either reading holds enough of it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import WHITE_SPACE
from pricelens.session import materialize

WINDOW_WORDS = 8
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.5
#: Windows with fewer words besides placeholders say too little as templates and match word for word only.
MIN_PLAIN_WORDS = 4

#: The two readings of a text: as written, and in lower case.
WRITTEN, LOWER = "written", "lower"
#: The two ways to compare a window.
TEMPLATE, VERBATIM = "template", "verbatim"
NUMBER, NAME, UNIT = "#", "@", "%"
#: Measures that are placeholders after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches feet miles meters metres g kg mg t lb lbs oz ml cl l "
    "s min h seconds minutes hours days weeks months years dollars euros pounds cents percent degrees"
).split()


#: Numbers with groups of three digits, or with one decimal point or comma. Longer rows such as 1,2,3 are several numbers.
GROUPED = r"\p{N}{1,3}(?:[,.'’\xA0\u202F]\p{N}{3}(?!\p{N}))++(?:[.,]\p{N}++)?+"
DECIMAL = r"(?<!\p{N}[.,])\p{N}++[.,]\p{N}++(?![.,]\p{N})"
WORD = rf"(?:{GROUPED}|{DECIMAL})[\p{{L}}\p{{N}}]*+|[\p{{L}}\p{{N}}]++"
#: Capitalised words with nothing but white space, hyphens or apostrophes between them.
NAMES = r"[A-ZÀ-ÖØ-Þ][\p{L}\p{N}]*+(?:[\s'’-]++[A-ZÀ-ÖØ-Þ][\p{L}\p{N}]*+)*+"


def _readings(text: Column) -> dict[str, Column]:
    """The words of ``text`` in each reading; none for null.

    A number is one word with its separators. As written, a run of capitalised
    words is one word too, so that names of any length are one placeholder.
    """
    text = F.coalesce(text, F.lit(""))
    return {
        WRITTEN: F.regexp_extract_all(text, F.lit(f"{NAMES}|{WORD}"), F.lit(0)),
        LOWER: F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)),
    }


def template(text_words: Column) -> Column:
    """``text_words`` with numbers, units and names as placeholders.

    Words compare by their UTF-8 bytes, so two bounds tell digits and capitals
    (those of ASCII, and the accented Latin ones) from other characters.
    """

    def placed(word: Column, at: Column) -> Column:
        after_number = (at > 0) & (F.get(text_words, at - 1) < ":")
        return (
            F.when(word < ":", NUMBER)
            .when(word < "[", NAME)
            .when(word.isin(UNITS) & after_number, UNIT)
            .when((word >= "À") & (word < "ß"), NAME)
            .otherwise(word)
        )

    return F.transform(text_words, placed)


def _as_written(text_words: Column, at: Column, size: Column) -> Column:
    """``size`` words from ``at`` on as one text, without regard to case and white space."""
    return F.lower(F.regexp_replace(F.array_join(F.slice(text_words, at + 1, size), " "), r"\s+", " "))


def _word_hashes(text_words: Column, template_words: Column) -> dict[str, Column]:
    """A hash of each word, as a template and as it stands, without regard to case and white space.

    Only names, which start with a capital, can hold white space. The functions
    look at nothing but the word: another column inside them might be worked
    out again for every word.
    """

    def as_it_stands(word: Column) -> Column:
        may_be_name = (word < "[") | (word >= "À")
        return F.xxhash64(F.lower(F.when(may_be_name, F.translate(word, WHITE_SPACE, "")).otherwise(word)))

    return {TEMPLATE: F.transform(template_words, lambda word: F.xxhash64(word)), VERBATIM: F.transform(text_words, as_it_stands)}


def _window(hashes: Column, at: Column, size: int, reading: str, kind: str) -> Column:
    return F.xxhash64(F.lit(f"{reading} {kind} {size}"), F.slice(hashes, at + 1, F.lit(size)))


def _document_windows(texts: DataFrame, wanted: list[tuple[str, int, str, int]]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``doc_at`` and hash ``window`` of the windows of every text.

    ``wanted`` lists reading, size, kind and stride; texts of fewer words than the size have no window.
    """
    of_words = texts.withColumns({reading: template(F.col(f"{reading}_words")) for reading in (WRITTEN, LOWER)})
    hashes = {
        f"{reading}_{kind}": column
        for reading in (WRITTEN, LOWER)
        for kind, column in _word_hashes(F.col(f"{reading}_words"), F.col(reading)).items()
        if any((reading, kind) == (r, k) for r, _, k, _ in wanted)
    }
    of_words = of_words.select("doc_id", "text_hash", *[column.alias(name) for name, column in hashes.items()])
    none = F.array().cast("array<struct<at:int,window:long>>")

    def windows(reading: str, size: int, kind: str, stride: int) -> Column:
        hashes = F.col(f"{reading}_{kind}")
        last = F.size(hashes) - size
        every = F.transform(
            F.sequence(F.lit(0), last, F.lit(stride)), lambda at: F.struct(at.alias("at"), _window(hashes, at, size, reading, kind).alias("window"))
        )
        return F.when(last >= 0, every).otherwise(none)

    return of_words.select("doc_id", "text_hash", F.inline(F.concat(none, *[windows(*w) for w in wanted])).alias("doc_at", "window"))


def _stride(size: int, fewest: int, min_share: float) -> int:
    """How far apart windows may be looked at without missing a document that holds enough of an item.

    A changed, added or missing word spoils ``size - 1`` windows or more in a
    row. With ``r`` runs of sound windows at least ``(r - 1) * (size - 1)`` are
    spoilt, and the sound ones are a given share of all, so the longest run has
    at least half of ``size - 1`` times the odds of that share. A single run
    has the share itself of the ``fewest`` windows of an item.
    """
    odds = min_share / (1 - min_share) if min_share < 1 else size
    return max(1, min(ceil((size - 1) * odds / 2), ceil(fewest * min_share)))


def _says_enough(template_words: Column, at: Column, size: int) -> Column:
    """Whether a window has enough words besides placeholders to be compared as a template."""
    plain = F.slice(template_words, at + 1, F.lit(size))
    for placeholder in (NUMBER, NAME, UNIT):
        plain = F.array_remove(plain, placeholder)
    return F.size(plain) >= MIN_PLAIN_WORDS


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Which documents hold which benchmark items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns, per document and item found, ``doc_id``, ``text_hash``
    (rows with equal ids and texts are one document), ``item_id``, ``share`` (of
    the item's windows, in the reading that finds more) and ``changed`` (whether
    a number, name or unit differs). Items shorter than a window are one window
    of their own length; items without words and null texts match nothing.
    ``documents`` is scanned twice: first every few words for any window of an
    item, then whole for the documents that have one.
    """
    read = F.array(*[F.struct(F.lit(r).alias("reading"), w.alias("item_words")) for r, w in _readings(F.col("text")).items()])
    items = benchmark.select("item_id", F.inline(read)).filter(F.size("item_words") > 0)
    items = items.withColumn("size", F.least(F.size("item_words"), F.lit(window_words)))
    items = materialize(items.withColumn("item_template", template(F.col("item_words"))), "benchmark-items")
    sizes = sorted(map(tuple, items.select("reading", "size").distinct().collect()))
    hashed = items.withColumns(_word_hashes(F.col("item_words"), F.col("item_template")))

    def of_item(reading: str, size: int) -> Column:
        def window(at: Column) -> Column:
            kinds = {kind: F.struct(F.lit(kind).alias("kind"), _window(F.col(kind), at, size, reading, kind).alias("hash")) for kind in (TEMPLATE, VERBATIM)}
            return F.when(_says_enough(F.col("item_template"), at, size), kinds[TEMPLATE]).otherwise(kinds[VERBATIM])

        mine = (F.col("reading") == reading) & (F.col("size") == size)
        last = F.size("item_words") - size
        return F.when(mine, F.transform(F.sequence(F.lit(0), last), lambda at: F.struct(at.alias("at"), window(at).alias("window"))))

    def anchor(reading: str, size: int) -> Column:
        return F.when((F.col("reading") == reading) & (F.col("size") == size), _window(F.col(TEMPLATE), F.col("item_at"), size, reading, TEMPLATE))

    no_window = F.array().cast("array<struct<at:int,window:struct<kind:string,hash:long>>>")
    windows = F.coalesce(*[of_item(*size) for size in sizes], no_window)
    item_windows = hashed.select("reading", "item_id", "size", TEMPLATE, F.inline(windows).alias("item_at", "window"))
    anchors = F.coalesce(*[anchor(*size) for size in sizes], F.lit(None).cast("long")).alias("anchor")
    item_windows = item_windows.select("reading", "item_id", "size", "item_at", "window.kind", F.col("window.hash").alias("window"), anchors)
    item_windows = materialize(item_windows, "benchmark-windows")
    wanted_kinds = [(*wanted, 1) for wanted in sorted(map(tuple, item_windows.select("reading", "size", "kind").distinct().collect()))]
    counts = item_windows.groupBy("reading", "item_id", "size").agg(F.count("*").alias("windows"))
    fewest = counts.groupBy("reading", "size").agg(F.min("windows")).collect()
    strides = sorted((reading, size, TEMPLATE, _stride(size, windows, min_share)) for reading, size, windows in fewest)
    counts = counts.drop("size")

    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    texts = documents.select(*key, *[w.alias(f"{r}_words") for r, w in _readings(F.col("text")).items()])
    same_row = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    met = _document_windows(texts, strides).join(item_windows.select(F.col("anchor").alias("window")), "window", "left_semi")
    met = materialize(met.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).distinct(), "benchmark-met")
    texts = materialize(texts.join(met, same_row, "left_semi").distinct(), "benchmark-texts")
    lines = (
        _document_windows(texts, wanted_kinds)
        .join(item_windows, "window")
        .groupBy("reading", "doc_id", "text_hash", "item_id", "size", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("at"))
    )
    lines = materialize(lines, "benchmark-matches")

    likely = lines.groupBy("reading", "doc_id", "text_hash", "item_id").agg(F.sum(F.size("at")).alias("found"))
    likely = likely.join(counts, ["reading", "item_id"]).filter(F.col("found") >= min_share * F.col("windows"))
    likely = materialize(likely.select("reading", "doc_id", "text_hash", "item_id"), "benchmark-likely")
    again = texts.withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})

    covered = F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + F.col("size") - 1))))

    def comparable(at: Column) -> Column:
        """Whether ``at`` is a placeholder whose words are known: at an item's edges a name may run on into the text around it."""
        edge = (at == 0) | (at == F.size("item_template") - 1)
        runs_on = edge & F.get("doc_words", at + F.col("shift")).rlike(r"^\p{L}.*\s")
        return F.get("item_template", at).isin(NUMBER, NAME, UNIT) & ~runs_on

    slots = F.filter(covered, comparable)
    pairs = F.transform(
        slots, lambda at: F.struct(F.get("item_words", at).alias("item"), F.get("doc_words", at + F.col("shift")).alias("doc"))
    )
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.item"))

    def same_words(at: Column) -> Column:
        return _as_written(F.col("item_words"), at, F.col("size")) == _as_written(F.col("doc_words"), at + F.col("shift"), F.col("size"))

    def distinct_places(column: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column))))

    checked = (
        lines.join(likely.withColumnRenamed("doc_id", "likely_doc"), ["reading", "text_hash", "item_id"])
        .filter(F.col("doc_id").eqNullSafe(F.col("likely_doc")))
        .join(items.drop("size"), ["reading", "item_id"])
        .join(again, same_row)
        .withColumn("doc_words", F.when(F.col("reading") == WRITTEN, F.col("written_words")).otherwise(F.col("lower_words")))
        .withColumn("pairs", F.array_distinct(pairs))
        .withColumn("same", F.filter("at", same_words))
        .withColumn("at", F.when(consistent, F.col("at")).otherwise(F.col("same")))
    )
    by_reading = (
        checked.groupBy("reading", "doc_id", "text_hash", "item_id")
        .agg(distinct_places("at").alias("found"), distinct_places("same").alias("same"))
        .join(counts, ["reading", "item_id"])
        .withColumn("share", F.col("found") / F.col("windows"))
        .filter(F.col("share") >= min_share)
    )
    best = F.max(F.struct("share", (F.col("same") == F.col("found")).alias("same")))
    found = by_reading.groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "text_hash", "item_id", "best.share", (~F.col("best.same")).alias("changed"))
