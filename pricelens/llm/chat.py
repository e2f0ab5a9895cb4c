"""Formatting conversations as training sequences within a token budget.

A long conversation becomes several windows. Prefix sums of the turns' tokens
cut it between turns; each window opens with the conversation's system turn and
a few turns of history, which are repeated for context and masked, so that each
assistant turn is a target exactly once.

Turns are marked by control strings. Where a text itself holds a control
string, of this template or of other common ones, a backslash after its first
character takes the meaning from it; strings that already look escaped get one
more, so the text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string.
CONTROL_TAILS = r"\|(?:turn|text|end|im_start|im_end|endoftext|system|user|assistant)\|>|/?s>|/?INST\]|</?SYS>>"

#: Tokens of a window: new turns, and history repeated before them. The system turn comes on top.
NEW_TOKENS, HISTORY_TOKENS, HISTORY_TURNS = 1536, 512, 2


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_TAILS})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_TAILS})", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Tokens by rule of thumb: one for every four characters begun, and three for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 3


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Windows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as text with a loss mask.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``loss`` (spans of
    ``text`` to learn, in characters, end exclusive) and ``repeated`` (how many
    turns at the start of the window are repeats).

    New turns hold at most ``NEW_TOKENS`` tokens, unless one turn alone is
    longer: it gets a window to itself and is never cut. Turns are ordered by
    ``turn``, null last, then by role and text, so repeated turn numbers keep
    all their rows. Null role and text count as empty. A conversation is put in
    order by one task, which spills to disk when it is long.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    system = (F.col("place") == 0) & (F.col("role") == "system")
    step = NEW_TOKENS // 2
    turns = (
        turns.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("system", system)
        .withColumn("tokens", F.when(system, 0).otherwise(estimated_tokens(F.col("text"))))
    )
    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("start", F.sum("tokens").over(so_far) - F.col("tokens"))
    # Turns of at most a step that start within the same step fill at most two steps.
    cut = (
        (F.col("tokens") > step)
        | (F.lag("tokens").over(by_place) > step)
        | (F.floor(F.col("start") / step) != F.floor(F.lag("start").over(by_place) / step))
    )
    opens = (F.col("place") == 0) | (cut & ~F.lag("system").over(by_place))
    turns = turns.withColumn("opens", opens).withColumn("window", (F.sum(F.col("opens").cast("int")).over(so_far) - 1).cast("int"))
    places = [F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated")))]
    for ahead in range(1, HISTORY_TURNS + 1):
        near = F.lead("start", ahead).over(by_place) - F.col("start") <= HISTORY_TOKENS
        repeat = F.lead("opens", ahead).over(by_place) & near & ~F.col("system")
        target = F.struct(F.lead("window", ahead).over(by_place).alias("window"), F.lit(True).alias("repeated"))
        places.append(F.when(repeat, F.array(target)).otherwise(F.array()))
    last = F.max("window").over(Window.partitionBy("conv_id"))
    later = F.transform(F.sequence(F.lit(1), F.col("last")), lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated")))
    copies = (
        turns.withColumn("last", last)
        .withColumn("into", F.concat(*places))
        .withColumn("into", F.when(F.col("system") & (F.col("last") > 0), F.concat("into", later)).otherwise(F.col("into")))
        .select("conv_id", "place", "role", "text", F.explode("into").alias("into"))
    )
    turn = F.struct("place", F.col("into.repeated").alias("repeated"), "role", "text")
    windows = copies.groupBy("conv_id", F.col("into.window").alias("window")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return _written(windows)


def _written(windows: DataFrame) -> DataFrame:
    """Write the turns of each window as text and note where its targets lie."""
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
            escaped(t["text"]).alias("body"),
            ((t["role"] == "assistant") & ~t["repeated"]).alias("target"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        loss = F.when(part["target"], F.concat(seen["loss"], span)).otherwise(seen["loss"])
        return F.struct((end + len(END)).alias("at"), loss.alias("loss"))

    return windows.withColumn("parts", parts).select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("parts", start, add)["loss"].alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read the new turns of each window back from its text.

    Adds ``turns`` (``role`` and ``text``, as they were before formatting) and
    ``learned`` (the restored text under each span of the loss mask).
    """

    def turn(written: Column) -> Column:
        parts = F.split(F.substr(written, F.lit(len(TURN) + 1)), r"<\|text\|>", 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    written = F.split("text", r"<\|end\|>", -1)
    new = F.slice(written, F.col("repeated") + 1, F.size(written) - 1 - F.col("repeated"))
    learned = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumn("turns", F.transform(new, turn)).withColumn("learned", learned)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text as read back from its windows.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of the
    learned texts in order), ``formatted_chars`` and ``windows``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    window = F.struct("window", lines.alias("lines"), F.array_join("learned", "").alias("learned"))
    whole = read_turns(formatted).groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.array_sort(F.collect_list(window)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("windows"),
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
        "windows",
    )
