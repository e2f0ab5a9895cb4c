"""What searches bring back: items that keywords share, and pages that must be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.ingest import DEFAULT_LIMIT, GROUP, MAX_PAGE, _page_fields, spread


def keyword_overlap(found: DataFrame) -> DataFrame:
    """How many items each pair of keywords shares, from rows of ``keyword`` and ``item_id``.

    Items are counted by the set of keywords that find them. There are far
    fewer such sets than items, so pairs are only formed from these, and the
    counts are exact. ``overlap`` is the percentage of the keyword with fewer
    items. Rows without an item or a keyword are left out.
    """
    by_item = found.dropna(subset=["item_id", "keyword"]).groupBy("item_id").agg(F.sort_array(F.collect_set("keyword")).alias("keywords"))
    sets = by_item.groupBy("keywords").agg(F.count("*").alias("items"))
    pairs = sets.select("items", "keywords", F.explode("keywords").alias("keyword_a"))
    pairs = pairs.select("items", "keyword_a", F.explode("keywords").alias("keyword_b")).where("keyword_a <= keyword_b")
    counts = pairs.groupBy("keyword_a", "keyword_b").agg(F.sum("items").alias("shared"))
    # Every keyword is paired with itself above, which gives its own number of items.
    single = counts.where("keyword_a = keyword_b")
    a = single.select("keyword_a", F.col("shared").alias("items_a"))
    b = single.select("keyword_b", F.col("shared").alias("items_b"))
    all_pairs = a.join(b, F.col("keyword_a") < F.col("keyword_b"))
    shared = F.coalesce("shared", F.lit(0))
    return all_pairs.join(counts, ["keyword_a", "keyword_b"], "left").select(
        "keyword_a", "keyword_b", "items_a", "items_b", shared.alias("shared"),
        (100.0 * shared / F.least("items_a", "items_b")).alias("overlap"),
    )


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """The pages of each search that failed or never landed.

    The first page with items tells how many items the search has and how many
    are on a page. Without a total, the search ends at its last landed page;
    without any items, only its first page is asked for. A page that landed
    well at least once isn't listed.
    """
    body = F.from_json("body", schemas.SEARCH_BODY)
    parsed = spread(pages).select(*GROUP, "page", "page_id", body.alias("_j"))
    outline = parsed.select(*GROUP, "page", "page_id", *_page_fields(F.col("_j")), F.col("_j.total").alias("total"))
    has_items = (F.col("n_items") > 0) & (F.col("page") >= 0)
    per_page = outline.groupBy(*GROUP, "page").agg(
        F.bool_and(F.col("status") == "failed").alias("failed"),
        F.min(F.when(has_items, F.struct("page_id", "limit", "total"))).alias("told"),
    )
    wanted = F.col("page").between(0, MAX_PAGE)
    searches = per_page.groupBy(*GROUP).agg(
        F.min(F.when(F.col("told").isNotNull(), F.struct("page", "told.limit", "told.total"))).alias("told"),
        F.max("page").alias("last"),
        F.map_from_entries(F.collect_list(F.when(wanted, F.struct("page", "failed")))).alias("landed"),
    )
    limit = F.when(F.col("told.limit") > 0, F.col("told.limit")).otherwise(DEFAULT_LIMIT)
    total = F.col("told.total")
    expected = F.when(F.col("told").isNull(), 1).when(total.isNull(), F.col("last") + 1).otherwise(F.ceil(total / F.col("limit")))
    numbered = searches.withColumn("limit", limit).select(
        *GROUP, "limit", "landed", F.explode(F.sequence(F.lit(0), F.lit(MAX_PAGE))).alias("page"), expected.alias("expected")
    )
    failed = F.try_element_at("landed", "page")
    return numbered.where((F.col("page") < F.col("expected")) & F.coalesce(failed, F.lit(True))).select(
        *GROUP, "page", (F.col("page").cast("bigint") * F.col("limit")).alias("offset"), "limit",
        F.when(failed, "failed").otherwise("missing").alias("reason"),
    )
