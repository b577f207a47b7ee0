"""Publish each store's result as its responses land on a stream.

Two streams follow each other. The first reads every response body once: it extracts the
listings, looks up their detail pages in a store of enriched pages, and lands one small row
for each attempt, with the attempt's outcome and what its listings come to. The second groups
these rows by store. Spark keeps the groups as state, so a micro-batch brings up the whole
history of the stores it touches without reading anything that landed before. A store is
published once it is decided (no pending request before its stopping point), and again when
more of its responses land, which changes its result only where a later pass replaces an error.
The current result of a store is its row from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators import coverage, outcomes
from storepulse.plans.acquisition import Acquisition
from storepulse.session import path_exists
from storepulse.sources.tables import Tables
from storepulse.streaming.landing import land, start
from storepulse.streaming.page_store import find_pages, write_pages

PUBLISHED_COLUMNS = ("run_key", "store_idx", "pass_no", "status", "query_string", "job_count", "job_title", "job_url")
ATTEMPT_SCHEMA = (
    "run_key string, row_index bigint, pass_no int, variant_rank int, provider string, provider_rank int, attempt_no int, "
    "response_id bigint, received_at timestamp, attempt_outcome string, attempt_message string, "
    "job_count bigint, job_title string, job_url string")


def read_attempts(tables: Tables, responses: DataFrame, pages_dir: str) -> DataFrame:
    """Each attempt's outcome and the number and representative of its listings, without bodies."""
    acq = Acquisition(tables, responses=responses, find_pages=lambda listings: find_pages(listings, pages_dir))
    attempts = outcomes.classify_attempts(acq.responses, acq.listing_counts)
    found = coverage.store_media_coverage(acq.final_listings, ["response_id"]).select("response_id", "job_count", "job_title", "job_url")
    return attempts.join(found, "response_id", "left").to(StructType.fromDDL(ATTEMPT_SCHEMA))


def store_histories(attempts: DataFrame) -> DataFrame:
    """All attempts of each store as one row; on a stream, Spark keeps these groups as state.

    A group is bounded by passes, search variants, providers and retries.
    """
    rest = [c for c in attempts.columns if c not in ("run_key", "row_index")]
    return attempts.groupBy("run_key", "row_index").agg(F.collect_set(F.struct(*rest)).alias("attempts"))


def decide(tables: Tables, histories: DataFrame) -> DataFrame:
    """Results of the decided stores among those given with all their attempts."""
    # A response that landed again after its detail pages changed has two rows; the first by order counts.
    each = histories.select("run_key", "row_index", F.explode("attempts").alias("a"))
    each = each.groupBy("run_key", "row_index", "a.response_id").agg(F.min("a").alias("a")).select("run_key", "row_index", "a.*")
    stores = histories.select("run_key", F.col("row_index").alias("store_idx"))
    acq = Acquisition(tables, only_stores=stores)
    variants = outcomes.resolve_provider_fallback(outcomes.reduce_attempts(each))
    passes = outcomes.first_hit_per_store(acq.run_stores, variants, each)
    latest = outcomes.latest_pass_outcomes(passes.join(acq.runs.select("run_key", "max_passes"), "run_key"), F.col("max_passes"))
    found = each.select("run_key", "response_id", "job_count", "job_title", "job_url")
    success = F.col("status") == "success"
    return latest.join(found, ["run_key", "response_id"], "left").select(
        "run_key", "store_idx", F.col("final_pass").alias("pass_no"), "status", "query_string",
        F.when(success, F.coalesce("job_count", F.lit(0))).otherwise(0).cast("bigint").alias("job_count"),
        F.when(success, F.col("job_title")).alias("job_title"), F.when(success, F.col("job_url")).alias("job_url"))


def current_results(published: DataFrame) -> DataFrame:
    """The latest published row per (run, store)."""
    latest = published.groupBy("run_key", "store_idx").agg(
        F.max_by(F.struct(*PUBLISHED_COLUMNS[2:]), F.col("batch_id")).alias("r"))
    return latest.select("run_key", "store_idx", *[F.col("r")[c].alias(c) for c in PUBLISHED_COLUMNS[2:]])


def publish_stream(tables: Tables, response_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> str:
    """Run both streams; returns the folder of published rows.

    Started again with the same ``work_dir``, they go on where they stopped. Enriched pages are
    stored at the first start.
    """
    spark = tables.spark
    pages_dir, attempts_dir, published_dir = (os.path.join(work_dir, name) for name in ("pages", "attempts", "published"))
    if not path_exists(spark, os.path.join(pages_dir, "_SUCCESS")):
        write_pages(Acquisition(tables).enrichment, pages_dir)

    def read(batch: DataFrame, batch_id: int) -> None:
        # A finished attempt at this batch stands: the second stream may have read it.
        if not path_exists(spark, os.path.join(attempts_dir, f"batch_id={batch_id}", "_SUCCESS")):
            land(read_attempts(tables, batch, pages_dir), attempts_dir, batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        land(decide(tables, batch), published_dir, batch_id)

    queries = [start(response_stream, read, os.path.join(work_dir, "checkpoint"), trigger)]
    if not trigger or "availableNow" in trigger:
        queries[0].awaitTermination()
    # The folder must exist before the first batch has landed.
    land(spark.createDataFrame([], ATTEMPT_SCHEMA), attempts_dir, -1)
    attempts = spark.readStream.schema(ATTEMPT_SCHEMA).parquet(attempts_dir)
    queries.append(start(store_histories(attempts), publish, os.path.join(work_dir, "publish_checkpoint"), trigger, "update"))
    for query in queries:
        query.awaitTermination()
    return published_dir
