"""Mixing sources to target weights.

The mix has a budget of words. Capped water-filling shares it out by weight:
no source may be repeated more than ``max_epochs`` times, and what a capped
source cannot take is shared again among the others, by weight, until every
target is within its cap. Each source then gives every document the whole
number of repetitions its target allows, and a seeded choice of documents one
repetition more, so that the words taken come within half a document of the
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

#: Tickets are 60-bit; their top 12 bits name one of 4096 blocks.
TICKET_BITS, BLOCK_BITS = 60, 12


def _ticket(key: Column, seed: Column) -> Column:
    """A document's place in the seeded order in which extra repetitions are given."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 64 - TICKET_BITS)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the words each source should give.

    ``sources`` has one row per source with ``size`` and a positive ``weight``.
    The level is the target per unit of weight; it rises until the sources not
    yet at their cap take up what the capped ones leave. One aggregate over the
    source table finds each next level, and only that number reaches the driver.
    If all caps together are below the budget, every target is its cap.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.lit(level) * F.col("weight") >= cap
        taken, free = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not free:
            return sources.withColumn("target", cap)
        rise = (budget - taken) / free
        if rise <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = rise


def source_shares(
    documents: DataFrame,
    weights: DataFrame,
    *,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """What each source gives to the mix, one row per source, for :func:`with_repetitions`.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words) and is read
    several times, so pass a stored table. ``weights`` has ``source`` and
    ``weight``; a null source is a source of its own, and sources without a
    weight are left out. The budget is ``budget_share`` of all words. A source
    without any words keeps its documents once.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("__source"), "weight")
    sources = materialize(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("__source"))).select("source", "size", "weight"), "mix-sources"
    )
    total = sources.agg(F.sum("size")).first()[0] or 0
    shares = (
        water_fill(sources, total * budget_share, max_epochs)
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(1))
        .withColumn("extra", F.when(F.col("size") > 0, F.col("target") - F.col("whole") * F.col("size")).otherwise(0.0))
        .select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "whole", "extra")
    )
    cuts = _cuts(documents, shares, seed)
    shares = shares.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    return materialize(shares.select("of", "source_size", "target", "whole", "cut", F.lit(seed).alias("seed")), "mix-shares")


def with_repetitions(documents: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``: how often each document enters the mix.

    ``documents`` may have any columns besides ``doc_id`` and ``source``; those
    with the names of the three new ones are replaced. Rows
    with equal ``doc_id`` and source are taken alike, and every run with the
    same seed takes the same.
    """
    share = shares.select(F.struct("*").alias("__share"))
    extra = (_ticket(F.col("doc_id"), F.col("__share.seed")) < F.col("__share.cut")).cast("long")
    times = (F.col("__share.whole") + F.coalesce(extra, F.lit(0))).cast("long")
    joined = documents.drop("source_size", "target", "times").join(share, F.col("source").eqNullSafe(F.col("__share.of")))
    return joined.select("*", "__share.source_size", "__share.target", times.alias("times")).drop("__share")


def _cuts(documents: DataFrame, shares: DataFrame, seed: int) -> DataFrame:
    """Per source the first ticket that gets no extra repetition.

    Word totals per block of tickets show in which block the extra words run
    out, and only that block's tickets are put in order, so a source with a
    third of all documents is never sorted as a whole.
    """
    tickets = documents.select("source", _ticket(F.col("doc_id"), F.lit(seed)).alias("ticket"), "size")
    block = F.shiftright("ticket", TICKET_BITS - BLOCK_BITS)
    by_block = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        tickets.groupBy("source", block.alias("block"))
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(by_block), F.lit(0)))
    )
    last = (
        blocks.join(shares.select("of", "extra"), F.col("source").eqNullSafe(F.col("of")))
        .filter((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("words")))
        .select("of", F.col("block").alias("last_block"), "before", "extra")
    )
    last = materialize(last, "mix-blocks")
    by_ticket = Window.partitionBy("source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)
    ordered = (
        tickets.join(last, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("last_block")))
        .groupBy("source", "ticket", "last_block", "before", "extra")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(by_ticket), F.lit(0)))
    )
    left_out = F.col("before") + F.col("words") / 2 > F.col("extra")
    next_block = F.shiftleft(F.col("last_block") + 1, TICKET_BITS - BLOCK_BITS)
    return ordered.groupBy(F.col("source").alias("cut_of"), next_block.alias("next")).agg(
        F.min(F.when(left_out, F.col("ticket"))).alias("first_out")
    ).select("cut_of", F.coalesce("first_out", "next").alias("cut"))
