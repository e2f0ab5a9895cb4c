"""Jobs compared with SQL statements of the same results, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from pricelens.plans import ingest_jobs as I
from pricelens.plans import listing_jobs as L
from pricelens.plans import market_jobs as M
from pricelens.plans import offer_jobs as O
from pricelens.plans import search_jobs
from pricelens.plans import stream_jobs as S

CASES = [
    (L.latest_listings, L.LATEST_LISTINGS_SQL),
    (L.without_accessories, L.WITHOUT_ACCESSORIES_SQL),
    (L.phone_titles, L.PHONE_TITLES_SQL),
    (L.priced_in_range, L.PRICED_IN_RANGE_SQL),
    (L.title_brands, L.TITLE_BRANDS_SQL),
    (L.title_storage, L.TITLE_STORAGE_SQL),
    (L.title_ram, L.TITLE_RAM_SQL),
    (L.title_camera, L.TITLE_CAMERA_SQL),
    (L.title_screen, L.TITLE_SCREEN_SQL),
    (L.funnel_counts, L.FUNNEL_COUNTS_SQL),
    (L.condition_scores, L.CONDITION_SCORES_SQL),
    (L.spec_medians, L.SPEC_MEDIANS_SQL),
    (L.listing_price_per_gb, L.PRICE_PER_GB_SQL),
    (L.label_index, L.LABEL_INDEX_SQL),
    (L.split_assignment, L.SPLIT_ASSIGNMENT_SQL),
    (L.validated_listings, L.VALIDATION_SQL),
    (L.brand_prices, L.BRAND_PRICES_SQL),
    (L.price_outliers_removed, L.PRICE_OUTLIERS_REMOVED_SQL),
    (L.price_changes, L.PRICE_CHANGES_SQL),
    (L.price_distribution, L.PRICE_DISTRIBUTION_SQL),
    (L.price_box, L.PRICE_BOX_SQL),
    (L.spec_sample, L.SPEC_SAMPLE_SQL),
    (L.seller_shares, L.SELLER_SHARES_SQL),
    (L.late_landings, L.LATE_LANDINGS_SQL),
    (L.snapshot_brand_prices, L.SNAPSHOT_BRAND_PRICES_SQL),
    (I.flattened_pages, I.TAKEN_ITEMS_SQL),
    (I.keyword_run_log, I.KEYWORD_RUN_LOG_SQL),
    (M.listing_history, M.LISTING_HISTORY_SQL),
    (M.brand_index, M.BRAND_INDEX_SQL),
    (M.keyword_quality, M.KEYWORD_QUALITY_SQL),
    (M.listing_context, M.LISTING_CONTEXT_SQL),
    (M.seller_advice, M.SELLER_ADVICE_SQL),
    (M.snapshot_drift, M.SNAPSHOT_DRIFT_SQL),
    (M.title_word_prices, M.TITLE_WORD_PRICES_SQL),
    (O.relisted_phones, O.RELISTED_PHONES_SQL),
    (O.listing_survival, O.LISTING_SURVIVAL_SQL),
    (O.price_cube, O.PRICE_CUBE_SQL),
    (search_jobs.keyword_overlap, search_jobs.KEYWORD_OVERLAP_SQL),
    (search_jobs.pages_to_refetch, search_jobs.PAGES_TO_REFETCH_SQL),
    (S.streamed_stale_listings, S.STALE_LISTINGS_SQL),
    (S.streamed_seller_sessions, S.SELLER_SESSIONS_SQL),
]

# Where tied latest fetches differ, any survivor is right; compare keys only.
KEY_ONLY_ON_ODD = {"latest_listings"}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("raw_listings", "search_pages", "search_terms", "condition_codes", "keyword_brands"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    got = [tuple(norm(x) for x in r) for r in job(spark, folder).collect()]
    want = [tuple(norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]
    if sf == "odd" and job.__name__ in KEY_ONLY_ON_ODD:
        got, want = [r[:1] for r in got], [r[:1] for r in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)
