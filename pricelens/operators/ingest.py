"""Search-page ingestion: parse landed responses, apply the stop rule, flatten.

Each landed body is parsed exactly once, in a narrow pass that writes a
columnar staging table (``stage``): one row per item with its page's status,
item count and limit. The stop rule is then decided on the page *outline*
(a few dozen bytes per page) with windows per (snapshot, keyword); its result
is a per-group table of the last page taken plus the list of repeat landings
to ignore. Both are small and are applied to the staged rows as filters, so
the page bodies are never shuffled by key.

Page rules, per (snapshot, keyword), pages in order from 0:

* a page is *failed* when its body is null, not a JSON object or has no
  ``itemSummaries``; *empty* when that array is empty; *short* when it holds
  fewer items than its ``limit`` (200 when absent);
* a page landed more than once counts once, as its smallest ``page_id``;
* reading stops before a missing page number or a failed or empty page, and
  after a short page or page 199.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import schemas
from pricelens.operators.cleaning import has_price

DEFAULT_LIMIT = 200
MAX_PAGE = 199
GROUP = ("snapshot", "keyword")

# A money amount must be a decimal number, perhaps with an exponent and white space around it, to be used.
AMOUNT = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def spread(pages: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread pages over at least ``min_partitions`` tasks (default: the cores).

    A landing of many files already scans in parallel and is left alone; only
    a scan that yields fewer partitions than the cluster has cores (one large
    row group, say) is redistributed round-robin before the JSON parse.
    """
    want = min_partitions or pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(want) if pages.rdd.getNumPartitions() < want else pages


def _page_fields(j: Column) -> list[Column]:
    items = j.itemSummaries
    status = F.when(items.isNull(), F.lit("failed")).when(F.size(items) == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return [
        status.alias("status"),
        F.coalesce(F.size(items), F.lit(0)).alias("n_items"),
        F.coalesce(j.limit, F.lit(DEFAULT_LIMIT)).alias("limit"),
    ]


PAGE_COLUMNS = ("page_id", "snapshot", "keyword", "page", "status", "n_items", "limit")

# Layout of the staging table written by ``stage``.
STAGED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
    + [f for f in schemas.RAW_LISTING.fields if f.name != "snapshot"]
    + [T.StructField("malformed", T.BooleanType())]
)


def stage(pages: DataFrame, materialize_to_work_dir: bool = True) -> DataFrame:
    """Parse every landed body once into a columnar staging table.

    One row per item (``position`` 0-based) and one row with a null position
    for a page without items; every row carries its page's status, item count
    and limit, the normalised raw fields and a ``malformed`` flag for an
    unusable price. The stop rule, flattening, normalising and the run log
    all read this table, so no body is parsed twice.
    """
    j = F.from_json(F.col("body"), schemas.SEARCH_BODY)
    parsed = spread(pages).select("page_id", "snapshot", "keyword", "page", "fetched_at", j.alias("_j"))
    exploded = parsed.select(
        "page_id",
        "snapshot",
        "keyword",
        "page",
        "fetched_at",
        *_page_fields(F.col("_j")),
        F.posexplode_outer(F.col("_j.itemSummaries")).alias("position", "it"),
    ).withColumn("position", F.col("position").cast("int"))
    staged = _normalized(exploded)
    if materialize_to_work_dir:
        from pricelens.session import materialize

        staged = materialize(staged, "page-staging")
    return staged


def first_rows(staged: DataFrame) -> DataFrame:
    """The first staged row of each landed page, which is all that the stop rule needs of it."""
    return staged.where(F.col("position").isNull() | (F.col("position") == 0))


def staged_outline(staged: DataFrame) -> DataFrame:
    """One row per landed page, from the staging table."""
    return first_rows(staged).select(*PAGE_COLUMNS)


def page_decisions(outline: DataFrame) -> DataFrame:
    """Outline rows with ``first_landing`` and ``taken`` flags.

    Windows run over outline rows of one (snapshot, keyword), never bodies.
    """
    first = Window.partitionBy(*GROUP, "page").orderBy("page_id")
    marked = outline.withColumn("first_landing", F.row_number().over(first) == 1)
    once = marked.where(F.col("first_landing") & (F.col("page") >= 0))
    order = Window.partitionBy(*GROUP).orderBy("page")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("page") != (F.row_number().over(order) - 1)
    own_bad = gap | (F.col("status") != "ok") | (F.col("page") > MAX_PAGE)
    short = F.col("n_items") < F.col("limit")
    decided = once.withColumns(
        {
            "_bad": F.max(own_bad.cast("int")).over(upto),
            "_short_before": F.coalesce(F.max(short.cast("int")).over(before), F.lit(0)),
            "short": short,
        }
    )
    taken = decided.select(
        *outline.columns, "first_landing", "short", ((F.col("_bad") == 0) & (F.col("_short_before") == 0)).alias("taken")
    )
    repeats = marked.where(~F.col("first_landing") | (F.col("page") < 0)).select(
        *outline.columns, "first_landing", F.lit(False).alias("short"), F.lit(False).alias("taken")
    )
    return taken.unionByName(repeats)


def stop_table(decisions: DataFrame) -> DataFrame:
    """Per (snapshot, keyword): pages landed and taken, items, last page, stop reason."""
    taken = F.col("taken")
    agg = decisions.groupBy(*GROUP).agg(
        F.count_distinct("page").alias("pages_landed"),
        F.count_if(taken).alias("pages_taken"),
        F.sum(F.when(taken, F.col("n_items")).otherwise(0)).alias("items"),
        F.max(F.when(taken, F.struct("page", "short"))).alias("_last"),
        F.min(F.when(~taken & F.col("first_landing") & (F.col("page") >= 0), F.struct("page", "status"))).alias("_next"),
    )
    n = F.col("pages_taken")
    nxt = F.col("_next")
    stop = (
        F.when(F.col("_last.short"), F.lit("short"))
        .when(F.col("_last.page") == MAX_PAGE, F.lit("max_pages"))
        .when((nxt.page == n) & (nxt.status == "failed"), F.lit("failed"))
        .when((nxt.page == n) & (nxt.status == "empty"), F.lit("empty"))
        .otherwise(F.lit("missing"))
    )
    return agg.select(
        *GROUP,
        F.col("pages_landed").cast("bigint"),
        F.col("pages_taken").cast("bigint"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("_last.page"), F.lit(-1)).alias("last_page"),
        stop.alias("stop"),
    )


def taken_rows(staged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Staged item rows of the pages the stop rule takes.

    Filters by the small per-group stop table and anti-joins the repeat
    landings; Spark broadcasts them when their size allows.
    """
    stops = stop_table(decisions).where(F.col("last_page") >= 0).select(*GROUP, "last_page")
    repeats = decisions.where(~F.col("first_landing")).select("page_id")
    items = staged.where(F.col("position").isNotNull())
    within = items.join(stops, list(GROUP)).where((F.col("page") >= 0) & (F.col("page") <= F.col("last_page")))
    return within.join(repeats, "page_id", "left_anti").drop("last_page")


def decisions_of(staged: DataFrame, write: bool = True) -> DataFrame:
    """Page decisions of the staged pages, written once as a small table.

    They feed two joins and the final filter; writing
    them keeps the windows from being recomputed for each use.
    """
    decisions = page_decisions(staged_outline(staged))
    if not write:
        return decisions
    from pricelens.session import materialize

    return materialize(decisions, "page-decisions")


def _amount(value: Column) -> Column:
    return F.regexp_extract(value, AMOUNT, 1).try_cast("double")


RAW_FIELDS = tuple(c for c in schemas.RAW_COLUMNS if c != "snapshot")


def _normalized(exploded: DataFrame) -> DataFrame:
    """Raw listing fields of each exploded item, plus the ``malformed`` flag.

    price is ``price.value`` when a ``price`` object is present (0.0 when it
    has no value), otherwise ``currentBidPrice.value``; an amount that is not
    a number marks the item malformed. currency is ``price.currency``
    when present, else 'USD' (so bid-only items are labelled USD).
    """
    it = F.col("it")
    has_price_obj = it.price.isNotNull()
    chosen = F.when(has_price_obj, it.price.value).otherwise(it.currentBidPrice.value)
    price = F.when(has_price_obj, F.when(it.price.value.isNull(), F.lit(0.0)).otherwise(_amount(it.price.value))).otherwise(
        _amount(it.currentBidPrice.value)
    )
    malformed = F.coalesce(chosen.isNotNull() & ~chosen.rlike(AMOUNT), F.lit(False))
    currency = F.when(has_price_obj & it.price.currency.isNotNull(), it.price.currency).otherwise(F.lit("USD"))
    return exploded.select(
        *PAGE_COLUMNS,
        "position",
        it.itemId.alias("item_id"),
        it.title.alias("title"),
        price.alias("price"),
        currency.alias("currency"),
        it.condition.alias("condition"),
        it.conditionId.alias("condition_id"),
        it.categoryPath.alias("category_path"),
        it.itemLocation.country.alias("item_location"),
        it.seller.username.alias("seller_username"),
        it.seller.feedbackScore.alias("seller_feedback_score"),
        it.image.imageUrl.alias("image_url"),
        it.itemWebUrl.alias("item_web_url"),
        it.shippingOptions.alias("shipping_options"),
        "fetched_at",
        malformed.alias("malformed"),
    )


NORMALIZED_COLUMNS = (
    "page_id",
    "position",
    "snapshot",
    "keyword",
    "page",
    "item_id",
    "title",
    "price",
    "currency",
    "condition",
    "condition_id",
    "category_path",
    "item_location",
    "seller_username",
    "seller_feedback_score",
    "image_url",
    "item_web_url",
    "shipping_options",
    "fetched_at",
)


def normalize(staged: DataFrame) -> DataFrame:
    """Every well-formed item of every parsable page (no stop rule)."""
    rows = staged.where(F.col("position").isNotNull() & ~F.col("malformed"))
    return rows.select(*NORMALIZED_COLUMNS)


def flatten(staged: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Items of the pages taken by the stop rule (repeats across pages stay)."""
    decisions = decisions_of(staged) if decisions is None else decisions
    return taken_rows(staged, decisions)


def priced(rows: DataFrame) -> DataFrame:
    """Drop records whose price is missing, NaN or zero; negatives stay."""
    return rows.where(has_price(F.col("price")))


def ingested_rows(staged: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Priced raw listing rows of the taken pages, with their provenance."""
    rows = priced(flatten(staged, decisions).where(~F.col("malformed")))
    return rows.select(*schemas.INGESTED_LISTING.fieldNames())


def run_log(staged: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per (snapshot, keyword): pages landed and taken, items read and kept,
    the stop reason, and whether the keyword is still configured."""
    decisions = decisions_of(staged)
    stops = stop_table(decisions)
    kept = ingested_rows(staged, decisions).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("kept"))
    terms = search_terms.select("keyword", "active")
    return (
        stops.join(kept, list(GROUP), "left")
        .join(terms, "keyword", "left")
        .select(
            *GROUP,
            "pages_landed",
            "pages_taken",
            "items",
            F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
            "stop",
            "active",
        )
    )
