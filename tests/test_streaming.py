from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import ingest
from pricelens.operators.cleaning import listing_dedup
from pricelens.session import run_dir
from pricelens.streaming import hourly_counts, ingest_stream, upsert_stream


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_page_stream_equals_batch_across_restarts(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/search_pages.parquet")
    work = run_dir(spark, "test-page-stream")
    # Land the pages as several files in shuffled order so the stream sees many batches.
    pages.orderBy(F.xxhash64("page_id")).repartition(6).write.parquet(f"{work}/src")
    state, out = f"{work}/state", f"{work}/out"
    q = ingest_stream.start(spark, f"{work}/src", state, out, max_files=2)
    q.awaitTermination()
    # A second run from the same checkpoint finds nothing new and adds nothing.
    q = ingest_stream.start(spark, f"{work}/src", state, out, max_files=2)
    q.awaitTermination()
    ingest_stream.finish(spark, state, out)
    ingest_stream.finish(spark, state, out)
    cols = schemas.INGESTED_LISTING.fieldNames()
    got = rows_of(ingest_stream.emitted_rows(spark, out), cols)
    want = rows_of(ingest.ingested_rows(ingest.stage(pages)), cols)
    assert got == want

    counts = hourly_counts.run_to_end(spark, out, f"{work}/counts")
    batch = ingest.ingested_rows(ingest.stage(pages)).groupBy("keyword", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("page_id").alias("pages")
    )
    assert rows_of(counts, ["keyword", "window_start", "items", "pages"]) == rows_of(
        batch, ["keyword", "window_start", "items", "pages"]
    )


def test_upsert_stream_equals_dedup(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_listings.parquet").select(*schemas.RAW_COLUMNS)
    work = run_dir(spark, "test-upsert-stream")
    raw.repartition(5).write.parquet(f"{work}/src")
    table = upsert_stream.run_to_end(spark, f"{work}/src", f"{work}/table", f"{work}/ckpt", max_files=1)
    expected = listing_dedup(raw)
    assert rows_of(table, ["item_id", "fetched_at"]) == rows_of(expected, ["item_id", "fetched_at"])
    again = upsert_stream.run_to_end(spark, f"{work}/src", f"{work}/table", f"{work}/ckpt", max_files=1)
    assert rows_of(again, schemas.RAW_COLUMNS) == rows_of(table, schemas.RAW_COLUMNS)


def test_hourly_counts_take_pages_that_land_days_late(spark):
    import json
    from datetime import datetime, timedelta

    work = run_dir(spark, "test-late-pages")
    t0 = datetime(2026, 3, 1, 10, 15)

    def body(ids):
        # Made-up search results.
        items = [{"itemId": f"v1|{i}|0", "title": "iPhone", "price": {"value": "10.00"}} for i in ids]
        return json.dumps({"limit": 2, "itemSummaries": items})

    first = [(1, "s1", "k", 0, t0, body([1, 2])), (2, "s1", "k", 1, t0, body([3]))]
    late = [(3, "s2", "k", 0, t0 - timedelta(days=9), body([4]))]
    spark.createDataFrame(first, schemas.SEARCH_PAGE).coalesce(1).write.mode("append").parquet(f"{work}/src")
    state, out = f"{work}/state", f"{work}/out"
    ingest_stream.run_to_end(spark, f"{work}/src", state, out)
    counts1 = hourly_counts.run_to_end(spark, out, f"{work}/counts")
    assert rows_of(counts1, ["items", "pages"]) == [(3, 2)]
    # The late page lands later as a new file, nine days behind in event time;
    # both streams resume from their checkpoints.
    spark.createDataFrame(late, schemas.SEARCH_PAGE).coalesce(1).write.mode("append").parquet(f"{work}/src")
    ingest_stream.run_to_end(spark, f"{work}/src", state, out)
    counts2 = hourly_counts.run_to_end(spark, out, f"{work}/counts")
    assert sorted(rows_of(counts2, ["items", "pages"])) == [(1, 1), (3, 2)]


def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, data_dir):
    from pricelens.plans.stream_jobs import stream_source

    work = run_dir(spark, "test-layouts")
    raw = spark.read.parquet(f"{data_dir}/odd/raw_listings.parquet").select(*schemas.RAW_COLUMNS)
    raw.repartition(3).write.parquet(f"{work}/raw_listings.parquet")
    for folder, name in ((work, "parts"), (f"{data_dir}/odd", "file")):
        table = upsert_stream.run_to_end(spark, stream_source(folder, "raw_listings"), f"{work}/{name}", f"{work}/{name}-state")
        assert rows_of(table, ["item_id", "fetched_at"]) == rows_of(listing_dedup(raw), ["item_id", "fetched_at"])


def test_a_later_landing_corrects_its_group(spark):
    import json
    from datetime import datetime

    work = run_dir(spark, "test-corrections")
    # Made-up search results: the second landing repeats page 0 under a smaller page_id.
    item = {"itemId": "v1|1|0", "title": "iPhone", "price": {"value": "10.00"}}
    body = json.dumps({"limit": 2, "itemSummaries": [item]})
    state, out = f"{work}/state", f"{work}/out"
    landings = [(9, datetime(2026, 3, 1, 12, 5)), (3, datetime(2026, 3, 1, 10, 5))]
    for at, (page_id, fetched) in enumerate(landings):
        page = spark.createDataFrame([(page_id, "s1", "k", 0, fetched, body)], schemas.SEARCH_PAGE)
        page.coalesce(1).write.mode("append").parquet(f"{work}/src")
        rows = ingest_stream.run_to_end(spark, f"{work}/src", state, out)
        ingest_stream.finish(spark, state, out)
        batch = ingest.ingested_rows(ingest.stage(spark.read.parquet(f"{work}/src")))
        assert rows_of(rows, ["page_id", "item_id"]) == rows_of(batch, ["page_id", "item_id"]) == [(landings[at][0], "v1|1|0")]
        counts = hourly_counts.run_to_end(spark, out, f"{work}/counts")
        assert rows_of(counts, ["items", "pages"]) == [(1, 1)]


def _page(page_id, keyword, page, body_items, limit=2):
    import json
    from datetime import datetime

    # Made-up search results.
    items = [{"itemId": f"v1|{i}|0", "title": "iPhone", "price": {"value": "10.00"}} for i in body_items or []]
    body = None if body_items is None else json.dumps({"limit": limit, "itemSummaries": items})
    return page_id, "s1", keyword, page, datetime(2026, 3, 1, 10, 5), body


def _land(spark, work, pages):
    spark.createDataFrame(pages, schemas.SEARCH_PAGE).coalesce(1).write.mode("append").parquet(f"{work}/src")


def test_groups_are_decided_without_reading_their_items(spark, monkeypatch):
    work, decisions_of, read = run_dir(spark, "test-outlines"), ingest.decisions_of, []

    def recorded(staged, *more):
        read.append(staged.inputFiles())
        return decisions_of(staged, *more)

    monkeypatch.setattr(ingest, "decisions_of", recorded)
    _land(spark, work, [_page(1, "k", 0, [1, 2]), _page(2, "k", 1, [3]), _page(3, "waiting", 0, [4, 5])])
    rows = ingest_stream.run_to_end(spark, f"{work}/src", f"{work}/state", f"{work}/out")
    assert rows_of(rows, ["page_id", "item_id"]) == [(1, "v1|1|0"), (1, "v1|2|0"), (2, "v1|3|0"), (3, "v1|4|0"), (3, "v1|5|0")]
    assert len(read) == 2
    assert not [file for files in read for file in files if "/landed/" in file]


def test_a_stream_that_began_without_outlines_goes_on(spark):
    import shutil

    work = run_dir(spark, "test-older-state")
    _land(spark, work, [_page(1, "k", 0, [1, 2])])
    ingest_stream.start(spark, f"{work}/src", f"{work}/new", f"{work}/out").awaitTermination()
    for part in ("landed", "checkpoint"):
        shutil.copytree(f"{work}/new/{part}".removeprefix("file:"), f"{work}/old/{part}".removeprefix("file:"))
    _land(spark, work, [_page(2, "k", 1, [3])])
    rows = ingest_stream.run_to_end(spark, f"{work}/src", f"{work}/old", f"{work}/out")
    assert rows_of(rows, ["page_id", "item_id"]) == [(1, "v1|1|0"), (1, "v1|2|0"), (2, "v1|3|0")]


def test_odd_pages_give_the_same_rows_streamed_as_in_one_go(spark):
    work, repeated = run_dir(spark, "test-odd-pages"), _page(6, "repeated", 0, [8])
    _land(spark, work, [_page(1, "k", 0, [1, 1]), _page(5, "k", 0, [9]), _page(2, "k", 1, None), _page(3, None, 0, [7]), _page(4, "none", 0, []), repeated, repeated])
    rows = ingest_stream.run_to_end(spark, f"{work}/src", f"{work}/state", f"{work}/out")
    batch = ingest.ingested_rows(ingest.stage(spark.read.parquet(f"{work}/src")))
    columns = ["page_id", "position", "item_id"]
    assert rows_of(rows, columns) == rows_of(batch, columns) == [(1, 0, "v1|1|0"), (1, 1, "v1|1|0")]


def test_hourly_counts_take_snapshots_of_any_name(spark):
    work = run_dir(spark, "test-snapshot-names")
    names = ["2026-03-01T10:05", "a+b", "50%", "a b", "é"]
    _land(spark, work, [(page_id, name, *_page(page_id, "k", 0, [page_id])[2:]) for page_id, name in enumerate(names)])
    ingest_stream.run_to_end(spark, f"{work}/src", f"{work}/state", f"{work}/out")
    counts = hourly_counts.run_to_end(spark, f"{work}/out", f"{work}/counts")
    assert rows_of(counts, ["keyword", "items", "pages"]) == [("k", len(names), len(names))]


def test_hourly_counts_may_begin_before_the_first_emission(spark):
    work = run_dir(spark, "test-early-counts")
    spark.createDataFrame([], schemas.SEARCH_PAGE).write.parquet(f"{work}/src")
    for pages, want in (([_page(1, None, 0, [1])], []), ([_page(2, "k", 0, [2])], [("k", 1, 1)])):
        _land(spark, work, pages)
        ingest_stream.run_to_end(spark, f"{work}/src", f"{work}/state", f"{work}/out")
        counts = hourly_counts.run_to_end(spark, f"{work}/out", f"{work}/counts")
        assert rows_of(counts, ["keyword", "items", "pages"]) == want
