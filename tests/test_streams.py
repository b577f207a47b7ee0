"""Streaming jobs against their batch definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from storepulse.plans import catalog, runs
from storepulse.sources.tables import Tables
from storepulse.session import prepare

COLUMNS = ["run_key", "store_idx", "status", "query_string", "job_count", "job_title", "job_url"]


def test_streamed_results_equal_batch_decided_results(spark, small_dir):
    streamed = catalog.stream_store_results(spark, small_dir)
    batch = catalog.store_results(spark, small_dir).filter(F.col("status") != "pending")
    have = sorted(tuple(r) for r in streamed.select(*COLUMNS).collect())
    want = sorted(tuple(r) for r in batch.select(*COLUMNS).collect())
    assert len({(r[0], r[1]) for r in have}) == len(have)
    assert have == want


def test_error_alerts_only_for_batches_with_errors(spark, odd_dir):
    alerts = catalog.stream_error_alerts(spark, odd_dir).collect()
    for a in alerts:
        assert a.failures > 0
        assert len(a.failed_queries) <= 5
        assert all(len(q) <= 200 for q in a.failed_queries)
        assert a.run_error >= a.failures


def test_streamed_results_over_several_micro_batches(spark, small_dir):
    from storepulse.session import shared_dir
    from storepulse.sources.tables import TABLE_NAMES

    folder = shared_dir(spark, "split_tables")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "search_responses":
            df = df.repartitionByRange(4, "received_at").sortWithinPartitions("received_at")
        df.write.parquet(f"{folder}/{name}.parquet")
    tables = Tables(prepare(spark), folder)
    streamed = runs.live_store_results(tables, max_files_per_trigger=1)
    batch = catalog.store_results(spark, folder).filter(F.col("status") != "pending")
    have = sorted(tuple(r) for r in streamed.select(*COLUMNS).collect())
    want = sorted(tuple(r) for r in batch.select(*COLUMNS).collect())
    assert have == want


FEED = "feed_id long, run_key string, row_index long, pass_no int, batch_num int, status string, query_string string, finished_at timestamp"


def _arrive(spark, inbox, rows):
    from datetime import datetime
    made = [(*r[:7], datetime.fromisoformat(r[7])) for r in rows]
    spark.createDataFrame(made, FEED).coalesce(1).write.mode("append").parquet(inbox)


def test_micro_batches_read_neither_earlier_bodies_nor_other_pages(spark, small_dir):
    from storepulse.plans.acquisition import Acquisition
    from storepulse.session import materialize, shared_dir
    from storepulse.streaming import page_store, store_results

    tables, pages = Tables(prepare(spark), small_dir), shared_dir(spark, "page_store_test")
    acq = Acquisition(tables)
    page_store.write_pages(acq.enrichment, pages, buckets=16)
    links = acq.html_listings.filter("url IS NOT NULL").limit(2)
    rows = spark.createDataFrame(links.collect(), links.schema)
    found = page_store.find_pages(rows, pages)
    assert 1 <= found.select(F.regexp_extract(F.input_file_name(), "bucket=([0-9]+)", 1)).distinct().count() <= 2
    keys = rows.select("run_key", "url").distinct()
    assert found.join(keys, ["run_key", "url"]).count() == acq.enrichment.join(keys, ["run_key", "url"]).count()
    # Deciding stores takes their landed attempts; response bodies and pages aren't among its files.
    attempts = materialize(store_results.read_attempts(tables, tables.responses.limit(50), pages))
    files = store_results.decide(tables, store_results.store_histories(attempts)).inputFiles()
    assert files and not any("search_responses" in f or "detail_pages" in f for f in files)
