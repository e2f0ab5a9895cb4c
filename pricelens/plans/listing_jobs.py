"""Jobs over raw listings: cleaning, title specs, encoding and the processed table.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the input tables (as views named after them); tests run them with
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.scores import condition_score as condition_score_of
from pricelens.functions.scores import price_per_gb, train_test_label
from pricelens.functions.title import (
    ACCESSORY_TERMS,
    BRAND_RULES,
    CAMERA_PATTERN,
    PHONE_TERMS,
    RAM_PATTERNS,
    SCREEN_PATTERN,
    STORAGE_GB_PATTERN,
    STORAGE_TB_PATTERN,
    brand_of,
    camera_mp_of,
    ram_gb_of,
    screen_inches_of,
    storage_gb_of,
)
from pricelens.functions.vectors import text_to_vector, vector_to_text
from pricelens.operators import cleaning, features, reports
from pricelens.plans import pipeline
from pricelens.session import materialize
from pricelens.sources.tables import raw_listings

RAW_COLS = (
    "item_id, title, price, currency, condition, condition_id, category_path, item_location, "
    "seller_username, seller_feedback_score, image_url, item_web_url, shipping_options, fetched_at, snapshot"
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _any_term_sql(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), {_q(t)})" for t in terms) + ")"


_BRAND_SQL = (
    "CASE WHEN title IS NULL THEN 'Unknown' "
    + " ".join(f"WHEN {_any_term_sql('title', needles)} THEN {_q(brand)}" for brand, needles in BRAND_RULES)
    + " ELSE 'Other' END"
)


def _int_sql(pattern: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(title, {_q(pattern)}, 1), '') AS INTEGER)"


_STORAGE_SQL = (
    f"CASE WHEN regexp_matches(title, {_q(STORAGE_TB_PATTERN)}) "
    f"THEN TRY_CAST(CAST({_int_sql(STORAGE_TB_PATTERN)} AS BIGINT) * 1024 AS INTEGER) "
    f"ELSE {_int_sql(STORAGE_GB_PATTERN)} END"
)
_RAM_SQL = (
    f"CASE WHEN regexp_matches(title, {_q(RAM_PATTERNS[0])}) THEN {_int_sql(RAM_PATTERNS[0])} "
    f"WHEN regexp_matches(title, {_q(RAM_PATTERNS[1])}) THEN {_int_sql(RAM_PATTERNS[1])} END"
)
_CAMERA_SQL = _int_sql(CAMERA_PATTERN)
_SCREEN_SQL = (
    f"CASE WHEN regexp_extract(title, {_q(SCREEN_PATTERN)}, 2) IN ('\"', '''') "
    f"THEN TRY_CAST(regexp_extract(title, {_q(SCREEN_PATTERN)}, 1) AS DOUBLE) END"
)
_CONDITION_SCORE_SQL = (
    "CASE WHEN contains(condition, 'New') THEN 1.0 WHEN contains(condition, 'Refurbished') THEN 0.7 "
    "WHEN contains(condition, 'Used') THEN 0.5 ELSE 0.3 END::DOUBLE"
)

# Latest fetch per item; ties broken by the remaining columns, larger first.
_LATEST_CTE = (
    f"latest AS (SELECT {RAW_COLS} FROM raw_listings QUALIFY row_number() OVER (PARTITION BY item_id "
    "ORDER BY fetched_at DESC, title DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST, "
    "condition DESC NULLS LAST, condition_id DESC NULLS LAST, category_path DESC NULLS LAST, "
    "item_location DESC NULLS LAST, seller_username DESC NULLS LAST, seller_feedback_score DESC NULLS LAST, "
    "image_url DESC NULLS LAST, item_web_url DESC NULLS LAST, shipping_options DESC NULLS LAST, "
    "snapshot DESC NULLS LAST) = 1)"
)
_TITLE_OK_SQL = f"title IS NOT NULL AND NOT {_any_term_sql('title', ACCESSORY_TERMS)} AND {_any_term_sql('title', PHONE_TERMS)}"
_PRICE_OK_SQL = "price IS NOT NULL AND NOT isnan(price) AND price >= 50 AND price <= 5000"
_SPLIT_SQL = (
    "CASE WHEN CAST(('0x' || substr(md5('42:' || item_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8 "
    "THEN 'train' ELSE 'test' END"
)
_CLEAN_CTE = (
    f"{_LATEST_CTE}, cleaned AS (SELECT * FROM latest WHERE {_TITLE_OK_SQL} AND {_PRICE_OK_SQL}), "
    f"specs AS (SELECT item_id, title, price, condition, {_BRAND_SQL} AS brand, {_STORAGE_SQL} AS storage_gb, "
    f"{_RAM_SQL} AS ram_gb, {_CAMERA_SQL} AS camera_mp, {_SCREEN_SQL} AS screen_inches FROM cleaned), "
    "medians AS (SELECT "
    "percentile_disc(0.5) WITHIN GROUP (ORDER BY storage_gb) AS m_storage, "
    "percentile_disc(0.5) WITHIN GROUP (ORDER BY ram_gb) AS m_ram, "
    "percentile_disc(0.5) WITHIN GROUP (ORDER BY camera_mp) AS m_camera, "
    "percentile_disc(0.5) WITHIN GROUP (ORDER BY screen_inches) AS m_screen FROM specs), "
    "filled AS (SELECT item_id, title, price, condition, brand, "
    "coalesce(storage_gb::DOUBLE, m_storage::DOUBLE) AS storage_gb, coalesce(ram_gb::DOUBLE, m_ram::DOUBLE) AS ram_gb, "
    "coalesce(camera_mp::DOUBLE, m_camera::DOUBLE) AS camera_mp, coalesce(screen_inches, m_screen::DOUBLE) AS screen_inches "
    "FROM specs, medians), "
    "derived AS (SELECT *, CASE WHEN storage_gb > 0 THEN price / storage_gb ELSE 0.0 END AS price_per_gb, "
    "CASE WHEN camera_mp > 0 THEN camera_mp / 100.0 ELSE 0.0 END AS camera_score FROM filled)"
)


# ------------------------------------------------------------------ cleaning


def latest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's latest fetch."""
    return cleaning.listing_dedup(raw_listings(spark, folder))


LATEST_LISTINGS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def without_accessories(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose title names no accessory term (titled rows only)."""
    return cleaning.accessory_exclude(raw_listings(spark, folder))


WITHOUT_ACCESSORIES_SQL = (
    f"SELECT {RAW_COLS} FROM raw_listings WHERE title IS NOT NULL AND NOT {_any_term_sql('title', ACCESSORY_TERMS)}"
)


def phone_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose title names a phone term."""
    return cleaning.phone_include(raw_listings(spark, folder))


PHONE_TITLES_SQL = f"SELECT {RAW_COLS} FROM raw_listings WHERE {_any_term_sql('title', PHONE_TERMS)}"


def priced_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows priced from 50 to 5000 inclusive."""
    return cleaning.price_range_filter(raw_listings(spark, folder))


PRICED_IN_RANGE_SQL = f"SELECT {RAW_COLS} FROM raw_listings WHERE {_PRICE_OK_SQL}"


def funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each cleaning stage; logs them as well."""
    counts = pipeline.cleaning_funnel(raw_listings(spark, folder))
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")


FUNNEL_COUNTS_SQL = (
    f"WITH {_LATEST_CTE}, flags AS (SELECT item_id, ({_TITLE_OK_SQL}) AS t_ok, "
    f"({_TITLE_OK_SQL} AND {_PRICE_OK_SQL}) AS p_ok, {_SPLIT_SQL} AS split FROM latest) "
    "SELECT * FROM (VALUES ('loaded', (SELECT count(*) FROM raw_listings)), "
    "('deduplicated', (SELECT count(*) FROM flags)), "
    "('title_filtered', (SELECT count(*) FROM flags WHERE t_ok)), "
    "('price_filtered', (SELECT count(*) FROM flags WHERE p_ok)), "
    "('train', (SELECT count(*) FROM flags WHERE p_ok AND split = 'train')), "
    "('test', (SELECT count(*) FROM flags WHERE p_ok AND split = 'test'))) AS t(stage, rows)"
)


def validated_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row marked valid or with the first rule it breaks; also
    writes the valid rows and the quarantined rows (with reasons) and logs the
    count per reason."""
    from pricelens.plans.store_jobs import validate_and_route

    return validate_and_route(spark, folder)


VALIDATION_SQL = (
    f"WITH r AS (SELECT {RAW_COLS}, CASE "
    "WHEN item_id IS NULL OR NOT regexp_full_match(item_id, 'v1\\|[0-9]+\\|[0-9]+') THEN 'bad_item_id' "
    "WHEN price IS NULL OR isnan(price) OR price = 0 THEN 'no_price' "
    "WHEN title IS NULL OR regexp_full_match(title, '[ \\t\\n\\x0B\\f\\r]*') THEN 'no_title' "
    "WHEN condition_id IS NOT NULL AND condition_id NOT IN (SELECT condition_id FROM condition_codes) "
    "THEN 'unknown_condition' END AS reason FROM raw_listings) "
    f"SELECT {RAW_COLS}, reason IS NULL AS valid, reason FROM r"
)


# ------------------------------------------------------------- title specs


def _distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return raw_listings(spark, folder).select("title").distinct()


def title_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brand of every distinct title."""
    return _distinct_titles(spark, folder).select("title", brand_of("title").alias("brand"))


TITLE_BRANDS_SQL = f"SELECT title, {_BRAND_SQL} AS brand FROM (SELECT DISTINCT title FROM raw_listings)"


def title_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Storage in GB of every distinct title."""
    return _distinct_titles(spark, folder).select("title", storage_gb_of("title").alias("storage_gb"))


TITLE_STORAGE_SQL = f"SELECT title, {_STORAGE_SQL} AS storage_gb FROM (SELECT DISTINCT title FROM raw_listings)"


def title_ram(spark: SparkSession, folder: str) -> DataFrame:
    """RAM in GB of every distinct title."""
    return _distinct_titles(spark, folder).select("title", ram_gb_of("title").alias("ram_gb"))


TITLE_RAM_SQL = f"SELECT title, {_RAM_SQL} AS ram_gb FROM (SELECT DISTINCT title FROM raw_listings)"


def title_camera(spark: SparkSession, folder: str) -> DataFrame:
    """Camera megapixels of every distinct title."""
    return _distinct_titles(spark, folder).select("title", camera_mp_of("title").alias("camera_mp"))


TITLE_CAMERA_SQL = f"SELECT title, {_CAMERA_SQL} AS camera_mp FROM (SELECT DISTINCT title FROM raw_listings)"


def title_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen size in inches of every distinct title (quote-mark form only)."""
    return _distinct_titles(spark, folder).select("title", screen_inches_of("title").alias("screen_inches"))


TITLE_SCREEN_SQL = f"SELECT title, {_SCREEN_SQL} AS screen_inches FROM (SELECT DISTINCT title FROM raw_listings)"


def condition_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every distinct condition label."""
    conds = raw_listings(spark, folder).select("condition").distinct()
    return conds.select("condition", condition_score_of("condition").alias("condition_score"))


CONDITION_SCORES_SQL = f"SELECT condition, {_CONDITION_SCORE_SQL} AS condition_score FROM (SELECT DISTINCT condition FROM raw_listings)"


# --------------------------------------------------- imputation and encoding


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.cleaned_specs(raw_listings(spark, folder))


def _imputation_report(specs: DataFrame, approximate: bool) -> DataFrame:
    """Fit the medians (failing on an all-null column, by name), fill the
    listing rows with them, and report per column the median and how many
    nulls were filled. The report is counted on the filled rows."""
    columns = list(features.SPEC_COLUMNS)
    medians = features.fit_medians(specs, approximate=approximate)
    flagged = specs.withColumns({f"_was_null_{c}": F.col(c).isNull() for c in columns})
    filled = features.impute(flagged, medians)
    counts = filled.agg(
        *[F.count_if(F.col(f"_was_null_{c}") & F.col(c).isNotNull()).alias(c) for c in columns]
    )
    entries = ", ".join(f"'{c}', CAST({medians[c]!r} AS DOUBLE), `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {entries}) as (column, median, filled)").select(
        "column", "median", F.col("filled").cast("bigint")
    )


def spec_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Lower median of each spec column and how many nulls it fills."""
    return _imputation_report(_specs(spark, folder), approximate=False)


SPEC_MEDIANS_SQL = (
    f"WITH {_CLEAN_CTE} SELECT * FROM (VALUES "
    "('storage_gb', (SELECT m_storage::DOUBLE FROM medians), (SELECT count(*) FROM specs WHERE storage_gb IS NULL)), "
    "('ram_gb', (SELECT m_ram::DOUBLE FROM medians), (SELECT count(*) FROM specs WHERE ram_gb IS NULL)), "
    "('camera_mp', (SELECT m_camera::DOUBLE FROM medians), (SELECT count(*) FROM specs WHERE camera_mp IS NULL)), "
    "('screen_inches', (SELECT m_screen::DOUBLE FROM medians), (SELECT count(*) FROM specs WHERE screen_inches IS NULL))"
    ") AS t(\"column\", median, filled)"
)


def approximate_spec_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians (rank error at most 1%) of each spec column."""
    return _imputation_report(_specs(spark, folder), approximate=True)


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    specs = _specs(spark, folder)
    return features.with_derived(features.impute(specs, features.fit_medians(specs)))


def listing_price_per_gb(spark: SparkSession, folder: str) -> DataFrame:
    """Price per GB of storage of every cleaned listing (0 without storage)."""
    return _filled(spark, folder).select("item_id", "price_per_gb")


PRICE_PER_GB_SQL = f"WITH {_CLEAN_CTE} SELECT item_id, price_per_gb FROM derived"


def listing_camera_score(spark: SparkSession, folder: str) -> DataFrame:
    """Camera megapixels over 100 of every cleaned listing."""
    return _filled(spark, folder).select("item_id", "camera_score")


CAMERA_SCORE_SQL = f"WITH {_CLEAN_CTE} SELECT item_id, camera_score FROM derived"


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every brand and condition label by falling frequency."""
    return features.category_index(_specs(spark, folder))


LABEL_INDEX_SQL = (
    f"WITH {_CLEAN_CTE}, long AS (SELECT 'brand' AS \"column\", brand AS label FROM specs "
    "UNION ALL SELECT 'condition', condition FROM specs), counts AS (SELECT \"column\", label, count(*) AS rows FROM long GROUP BY ALL) "
    "SELECT \"column\", label, (row_number() OVER (PARTITION BY \"column\" ORDER BY label IS NULL, rows DESC, label ASC) - 1)::INTEGER AS idx, rows FROM counts"
)


def one_hot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and condition one-hot slots of every cleaned listing."""
    specs = _specs(spark, folder)
    labels = features.fit_labels(specs)
    return specs.select(
        "item_id",
        features.one_hot("brand", labels["brand"]).alias("brand_slots"),
        features.one_hot("condition", labels["condition"]).alias("condition_slots"),
    )


def _fitted(spark: SparkSession, folder: str):
    specs = _specs(spark, folder)
    return specs, features.ListingFeatures.fit(specs)


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The unscaled feature vector of every cleaned listing."""
    specs, state = _fitted(spark, folder)
    return state.unscaled(specs).select("item_id", "features_raw")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The standardised feature vector of every cleaned listing."""
    specs, state = _fitted(spark, folder)
    return state.transform(specs).select("item_id", "features")


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every cleaned listing, fixed by its id."""
    cleaned = cleaning.clean_listings(raw_listings(spark, folder), ["item_id"])
    return cleaned.select("item_id", train_test_label("item_id").alias("split"))


SPLIT_ASSIGNMENT_SQL = f"WITH {_CLEAN_CTE} SELECT item_id, {_SPLIT_SQL} AS split FROM cleaned"


def processed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The processed listing table (not written)."""
    return pipeline.preprocess(raw_listings(spark, folder)).processed


def feature_text(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors rendered as comma-joined text."""
    return processed_listings(spark, folder).select("item_id", vector_to_text("features").alias("features_text"))


def feature_text_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Feature text parsed back to vectors (strict mode)."""
    text = feature_text(spark, folder)
    return text.select("item_id", text_to_vector("features_text", "strict").alias("features"))


# ----------------------------------------------------------- listing reports


def brand_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What each brand's phones cost: listings, price range, mean price and
    mean price per GB over cleaned listings."""
    specs = _specs(spark, folder)
    filled = features.impute(specs, features.fit_medians(specs, columns=("storage_gb",)))
    filled = filled.withColumn("price_per_gb", price_per_gb("price", "storage_gb"))
    return filled.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price_per_gb").alias("avg_price_per_gb"),
    )


BRAND_PRICES_SQL = (
    f"WITH {_CLEAN_CTE} SELECT brand, count(*) AS listings, avg(price) AS avg_price, min(price) AS min_price, "
    "max(price) AS max_price, avg(price_per_gb) AS avg_price_per_gb FROM derived GROUP BY brand"
)


def brand_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per brand (rank error at most 1%)."""
    specs = _specs(spark, folder)
    q = specs.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.25, 0.5, 0.75], 10000).alias("_q")
    )
    return q.select("brand", F.col("n").cast("bigint"), F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def price_outliers_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings within 1.5 interquartile ranges of the price quartiles."""
    cleaned = cleaning.clean_listings(raw_listings(spark, folder), ["item_id", "price"]).select("item_id", "price")
    return reports.iqr_outlier_removal(cleaned)


PRICE_OUTLIERS_REMOVED_SQL = (
    f"WITH {_CLEAN_CTE}, q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM cleaned) "
    "SELECT item_id, price FROM cleaned, q WHERE price >= q1 - 1.5 * (q3 - q1) AND price <= q3 + 1.5 * (q3 - q1)"
)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest price of items fetched at two or more times."""
    return reports.price_change_across_fetches(raw_listings(spark, folder))


PRICE_CHANGES_SQL = (
    "WITH p AS (SELECT * FROM raw_listings WHERE price IS NOT NULL AND NOT isnan(price)), "
    "g AS (SELECT item_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, "
    "count(DISTINCT fetched_at) AS fetches FROM p GROUP BY item_id HAVING count(DISTINCT fetched_at) >= 2), "
    "f AS (SELECT g.*, (SELECT min(price) FROM p WHERE p.item_id = g.item_id AND p.fetched_at = g.first_fetched_at) AS first_price, "
    "(SELECT max(price) FROM p WHERE p.item_id = g.item_id AND p.fetched_at = g.last_fetched_at) AS last_price FROM g) "
    "SELECT item_id, first_fetched_at, last_fetched_at, first_price, last_price, fetches, last_price - first_price AS change, "
    "CASE WHEN first_price > 0 THEN 100.0 * (last_price - first_price) / first_price END AS change_percent FROM f"
)


def _cleaned_prices(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(cleaning.clean_listings(raw_listings(spark, folder), ["price"]).select("price"), "cleaned-prices")


def price_distribution(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of processed listing prices."""
    return reports.histogram(_cleaned_prices(spark, folder), "price", bins)


PRICE_DISTRIBUTION_SQL = (
    f"WITH {_CLEAN_CTE}, s AS (SELECT min(price) AS m, max(price) AS mx FROM cleaned), "
    "b AS (SELECT CASE WHEN mx > m THEN least(floor((price - m) / (mx - m) * 50), 49) ELSE 0 END::INTEGER AS bin FROM cleaned, s), "
    "c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin) "
    "SELECT r.bin, m + r.bin * (mx - m) / 50 AS lower, m + (r.bin + 1) * (mx - m) / 50 AS upper, coalesce(c.count, 0) AS count "
    "FROM (SELECT range::INTEGER AS bin FROM range(50)) r CROSS JOIN s LEFT JOIN c ON c.bin = r.bin"
)


def price_box(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, extremes, quartiles, whiskers and outlier count of processed prices."""
    return reports.box_stats(_cleaned_prices(spark, folder), "price")


PRICE_BOX_SQL = (
    f"WITH {_CLEAN_CTE}, q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS med, "
    "quantile_cont(price, 0.75) AS q3 FROM cleaned) "
    "SELECT count(*) AS n, avg(price) AS mean, min(price) AS min, any_value(q1) AS q1, any_value(med) AS median, "
    "any_value(q3) AS q3, max(price) AS max, min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
    "max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
    "count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers FROM cleaned, q"
)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of price and six listing features."""
    return reports.correlation_matrix(_filled(spark, folder))


def spec_sample(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """A fixed, hash-ordered sample of storage, RAM and price for the 3D view."""
    listings = _filled(spark, folder)
    order = [F.md5(F.concat(F.lit("42:"), F.col("item_id"))), F.col("item_id")]
    return listings.orderBy(*order).limit(n).select("item_id", "storage_gb", "ram_gb", "price")


SPEC_SAMPLE_SQL = (
    f"WITH {_CLEAN_CTE} SELECT item_id, storage_gb, ram_gb, price FROM derived "
    "ORDER BY md5('42:' || item_id), item_id LIMIT 500"
)


# ------------------------------------------------------------ landing health


def seller_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct items and share of all raw rows per seller.

    Shows how concentrated the landed data is on a few sellers. The grouped
    counts combine map-side, so a seller holding a large share of the rows
    does not load one task.
    """
    raw = raw_listings(spark, folder).select("seller_username", "item_id")
    total = raw.count()
    per = raw.groupBy("seller_username").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items")
    )
    return per.select(
        "seller_username",
        F.col("rows").cast("bigint"),
        F.col("items").cast("bigint"),
        (F.lit(100.0) * F.col("rows") / F.lit(total)).alias("row_share"),
    )


SELLER_SHARES_SQL = (
    "SELECT seller_username, count(*) AS rows, count(DISTINCT item_id) AS items, "
    "100.0 * count(*) / (SELECT count(*) FROM raw_listings) AS row_share FROM raw_listings GROUP BY seller_username"
)


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: rows, rows fetched before the snapshot's run started
    (landed late, in a later run), and their share. A label that is not a
    ``yyyyMMdd_HHmmss`` time gives null late counts."""
    raw = raw_listings(spark, folder).select("snapshot", "fetched_at")
    start = F.try_to_timestamp(F.concat("snapshot", F.lit(" +0000")), F.lit("yyyyMMdd_HHmmss xx"))  # labels are in UTC
    late = F.col("fetched_at") < start
    per = raw.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count(start) > 0, F.count_if(late)).alias("late_rows"),
    )
    return per.select(
        "snapshot",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        (F.lit(100.0) * F.col("late_rows") / F.col("rows")).alias("late_share"),
    )


LATE_LANDINGS_SQL = (
    "WITH r AS (SELECT snapshot, fetched_at, try_strptime(snapshot, '%Y%m%d_%H%M%S')::TIMESTAMPTZ AS start FROM raw_listings) "
    "SELECT snapshot, count(*) AS rows, CASE WHEN count(start) > 0 THEN count(*) FILTER (WHERE fetched_at < start) END AS late_rows, "
    "100.0 * (CASE WHEN count(start) > 0 THEN count(*) FILTER (WHERE fetched_at < start) END) / count(*) AS late_share "
    "FROM r GROUP BY snapshot"
)


def snapshot_brand_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Median and quartiles of cleaned phone prices per brand in each landing
    snapshot, to follow prices from run to run.

    Within a snapshot an item counts once (its latest fetch there); the title
    and price filters then apply as in cleaning. Quartiles are exact and
    interpolated.
    """
    from pricelens.operators.cleaning import latest_per_key
    from pricelens.operators.quantiles import exact_quantiles

    raw = raw_listings(spark, folder).select("snapshot", "item_id", "fetched_at", "title", "price")
    keyed = raw.withColumn("_key", F.concat_ws("\u0000", "snapshot", "item_id"))
    latest = latest_per_key(keyed.select("_key", "fetched_at", "title", "price", "snapshot"), "_key", "fetched_at")
    kept = cleaning.price_range_filter(cleaning.phone_include(cleaning.accessory_exclude(latest)))
    branded = kept.withColumn("brand", brand_of("title"))
    q = exact_quantiles(branded, "price", [0.25, 0.5, 0.75], ["q1", "median", "q3"], keys=["snapshot", "brand"])
    return q.select("snapshot", "brand", F.col("n").alias("listings"), "q1", "median", "q3")


SNAPSHOT_BRAND_PRICES_SQL = (
    "WITH l AS (SELECT snapshot, item_id, title, price FROM raw_listings QUALIFY row_number() OVER "
    "(PARTITION BY snapshot, item_id ORDER BY fetched_at DESC, title DESC NULLS LAST, price DESC NULLS LAST) = 1), "
    f"c AS (SELECT snapshot, price, {_BRAND_SQL} AS brand FROM l WHERE {_TITLE_OK_SQL} AND {_PRICE_OK_SQL}) "
    "SELECT snapshot, brand, count(*) AS listings, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, "
    "quantile_cont(price, 0.75) AS q3 FROM c GROUP BY snapshot, brand"
)
