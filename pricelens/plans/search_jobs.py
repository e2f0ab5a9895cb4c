"""Jobs that look after the searches themselves: redundant keywords and pages to fetch again.

Each takes ``(spark, folder)`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL; tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import searches
from pricelens.plans.ingest_jobs import _PAGE_DECISIONS_SQL, flattened_pages
from pricelens.sources.tables import search_pages


def keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many items each pair of search keywords shares."""
    return searches.keyword_overlap(flattened_pages(spark, folder))


KEYWORD_OVERLAP_SQL = (
    _PAGE_DECISIONS_SQL
    + """
, i AS (SELECT DISTINCT keyword, json_extract_string(arr, '$[' || pos || '].itemId') AS item_id
        FROM taken, range(CAST(n_items AS BIGINT)) AS r(pos)),
k AS (SELECT keyword, count(*) AS items FROM i WHERE item_id IS NOT NULL GROUP BY keyword),
s AS (SELECT a.keyword AS ka, b.keyword AS kb, count(*) AS shared FROM i a JOIN i b USING (item_id) GROUP BY ALL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.items AS items_a, b.items AS items_b, coalesce(shared, 0) AS shared,
  100.0 * coalesce(shared, 0) / least(a.items, b.items) AS overlap
FROM k a JOIN k b ON a.keyword < b.keyword LEFT JOIN s ON ka = a.keyword AND kb = b.keyword
"""
)


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Search pages that failed or never landed, with the offset to ask for."""
    return searches.pages_to_refetch(search_pages(spark, folder))


PAGES_TO_REFETCH_SQL = (
    _PAGE_DECISIONS_SQL
    + """
, t AS (SELECT o.*, CASE WHEN n_items > 0 THEN TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) END AS total
        FROM o JOIN search_pages USING (page_id)),
told AS (SELECT snapshot, keyword, CASE WHEN lim > 0 THEN lim ELSE 200 END AS lim, total FROM t WHERE n_items > 0
         QUALIFY row_number() OVER (PARTITION BY snapshot, keyword ORDER BY page, page_id) = 1),
g AS (SELECT snapshot, keyword, max(page) AS last FROM o GROUP BY ALL),
e AS (SELECT snapshot, keyword, coalesce(lim, 200) AS lim,
        CASE WHEN lim IS NULL THEN 1 WHEN total IS NULL THEN last + 1 ELSE ceil(total / lim) END AS pages
      FROM g LEFT JOIN told USING (snapshot, keyword)),
l AS (SELECT snapshot, keyword, page, bool_and(status = 'failed') AS failed FROM o GROUP BY ALL)
SELECT e.snapshot, e.keyword, r.page::INT AS page, r.page * lim AS "offset", lim AS "limit",
  CASE WHEN failed THEN 'failed' ELSE 'missing' END AS reason
FROM e JOIN range(200) AS r(page) ON r.page < pages LEFT JOIN l ON l.snapshot = e.snapshot AND l.keyword = e.keyword AND l.page = r.page
WHERE coalesce(failed, true)
"""
)
