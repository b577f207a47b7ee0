"""Run-level jobs: search requests, the run summary, the full run with its
written outputs, and the live views over streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators import archive, listings, recovery, reports, roster, search_terms
from storepulse.plans.acquisition import Acquisition
from storepulse.session import materialize, path_exists, shared_dir
from storepulse.sources import exports, history
from storepulse.sources.dead_letters import read_dead_letters
from storepulse.sources.tables import Tables, filter_run
from storepulse.streaming import feed, store_results as published
from storepulse.streaming.landing import landed, stream_of


def search_requests_of_runs(tables: Tables, run_key: str | None = None) -> DataFrame:
    """Ranked search requests of every valid store of each run (one per variant and provider)."""
    acq = Acquisition(tables, run_key)
    return search_terms.run_search_requests(roster.stores_of_runs(acq.valid_stores, acq.runs))


def write_search_requests(tables: Tables, out_dir: str, run_key: str | None = None) -> DataFrame:
    """Write the stores, validation log and search requests of the run(s) under ``out_dir``.

    Each table is partitioned by ``run_key`` (the requests are what the
    fetcher reads, one folder per run). Returns the written requests.
    """
    acq = Acquisition(tables, run_key)
    stores_dir = os.path.join(out_dir, "stores")
    roster.stores_of_runs(acq.valid_stores, acq.runs).write.mode("overwrite").partitionBy("run_key").parquet(stores_dir)
    stores = tables.spark.read.parquet(stores_dir)
    files = acq.runs.select("run_key", F.col("roster_path").alias("source_file"))
    roster.validation_log(tables.roster).join(files, "source_file").write.mode("overwrite").partitionBy(
        "run_key").parquet(os.path.join(out_dir, "validation_log"))
    requests_dir = os.path.join(out_dir, "requests")
    search_terms.run_search_requests(stores).write.mode("overwrite").partitionBy("run_key").parquet(requests_dir)
    return tables.spark.read.parquet(requests_dir)


def write_search_listings(tables: Tables, out_dir: str, run_key: str | None = None) -> DataFrame:
    """Write the raw listings of all landed responses and, per run, how many bodies could not be read.

    The tables are ``out_dir``/listings and ``out_dir``/unreadable_bodies. Returns the written listings.
    """
    responses = filter_run(tables.responses, run_key)
    path = os.path.join(out_dir, "listings")
    listings.extract_search_listings(responses).drop("description", "card_text").write.mode("overwrite").parquet(path)
    bodies = responses.where("http_status = 200").select(
        "run_key", "response_id", listings.body_is_json(F.col("body")).alias("readable")).dropDuplicates(["response_id"])
    bodies.groupBy("run_key").agg(F.count("*").alias("responses"), F.count_if(~F.col("readable")).alias("unreadable")).write.mode(
        "overwrite").parquet(os.path.join(out_dir, "unreadable_bodies"))
    return tables.spark.read.parquet(path)


def rewrite_dead_letters(tables: Tables, out_dir: str, run_key: str | None = None) -> DataFrame:
    """Bring the dead letters up to date as a new version of the table ``out_dir``/dead_letters.

    Starts from the table if it exists, else from the landed dead-letter lines.
    """
    acq = Acquisition(tables, run_key)
    path = os.path.join(out_dir, "dead_letters")
    known = exports.current_table(tables.spark, path) if exports.has_table(tables.spark, path) else read_dead_letters(tables.dead_letter_lines)
    return filter_run(exports.replace_table(recovery.update_dead_letters(known, acq.pass_outcomes, acq.run_stores), path), run_key)


def write_reconciliation(tables: Tables, out_dir: str) -> DataFrame:
    """Compare the published export with the live feed; stores that differ become the table ``out_dir``/differences."""
    compared = materialize(archive.reconcile_export(tables.prior_export, tables.raw_outcome_feed, tables.roster, tables.runs), "reconciliation")
    compared.where("result != 'equal'").write.mode("overwrite").parquet(os.path.join(out_dir, "differences"))
    return compared


SUMMARY_COLUMNS = (
    "run_key", "total_input_records", "valid_records", "skipped_records", "success_records",
    "no_result_records", "error_records", "pending_records", "api_requests", "success_rate")


def run_summary(acq: Acquisition) -> DataFrame:
    """One summary row per run (inputs, validation, statuses, searches, success rate)."""
    summary = reports.run_summary(acq.tables.roster, acq.runs, acq.store_results, acq.responses)
    return summary.select(*SUMMARY_COLUMNS)


def acquisition_run(tables: Tables, out_dir: str, run_key: str | None = None) -> DataFrame:
    """The whole run (or all runs), writing every published output under ``out_dir``.

    Writes the validation log, store results (Parquet, partitioned by
    run_key), processing log and error list, the export CSV with a BOM and
    Japanese headers (one folder per run), the updated dead letters (as a
    new version of their table) and one run-history row per
    finished run. Run again into the same ``out_dir`` (a restart), stores
    already decided under the run key keep their published rows and only the
    others are computed. Returns the run summary rows.
    """
    acq = whole = Acquisition(tables, run_key)
    files = acq.runs.select(F.col("roster_path").alias("source_file"))
    roster.validation_log(tables.roster).join(files, "source_file", "left_semi").write.mode("overwrite").parquet(
        os.path.join(out_dir, "validation_log"))
    results_dir = os.path.join(out_dir, "store_results")
    columns = [*acq.store_results.columns, "pass_no"]
    log_dir = os.path.join(out_dir, "processing_log")
    finished = earlier_log = None
    dead_letters = read_dead_letters(tables.dead_letter_lines)
    if path_exists(tables.spark, results_dir):
        # Restart: stores decided without an error keep their rows and log and are not
        # computed again. Failed ones are, since a later pass may have answered.
        prior = tables.spark.read.parquet(results_dir).join(acq.runs.select("run_key"), "run_key", "left_semi")
        finished = materialize(prior.filter(~F.col("status").isin("pending", "error")).select(*columns), "finished_results")
        todo = roster.stores_of_runs(acq.valid_stores, acq.runs).join(
            finished.select("run_key", "store_idx"), ["run_key", "store_idx"], "left_anti")
        acq = Acquisition(tables, run_key, only_stores=todo)
        if path_exists(tables.spark, log_dir):
            earlier_log = materialize(tables.spark.read.parquet(log_dir).join(
                finished.select("run_key", "store_idx"), ["run_key", "store_idx"], "left_semi"), "finished_log")
        if exports.has_table(tables.spark, os.path.join(out_dir, "dead_letters")):
            dead_letters = exports.current_table(tables.spark, os.path.join(out_dir, "dead_letters"))
    rows = acq.store_results_full.select(*columns)
    if finished is not None:
        rows = rows.unionByName(finished)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_key").parquet(results_dir)
    # Every later output reads the stored results instead of recomputing them.
    results = tables.spark.read.parquet(results_dir).join(acq.runs.select("run_key"), "run_key", "left_semi")
    log = reports.processing_log(acq.pass_outcomes, acq.listing_counts)
    if earlier_log is not None:
        log = log.unionByName(earlier_log)
    log = materialize(log, "processing_log")
    log.write.mode("overwrite").parquet(log_dir)
    log.filter(F.col("in_error_list")).write.mode("overwrite").parquet(os.path.join(out_dir, "error_list"))
    export = reports.format_export(results, keep=("run_key", "pass_no"))
    exports.write_export(export, os.path.join(out_dir, "export"))
    dead = recovery.update_dead_letters(dead_letters, acq.pass_outcomes, acq.run_stores)
    exports.replace_table(dead.join(acq.runs.select("run_key"), "run_key", "left_semi"), os.path.join(out_dir, "dead_letters"))
    summary = reports.run_summary(tables.roster, acq.runs, results, whole.responses).select(*SUMMARY_COLUMNS)
    history.append_run_history(history.history_rows(summary, acq.runs), os.path.join(out_dir, "run_history"))
    return summary


def run_history(tables: Tables, out_dir: str) -> DataFrame:
    """Append the history rows of finished runs (twice, to show it is idempotent) and read them back."""
    acq = Acquisition(tables)
    rows = history.history_rows(run_summary(acq), acq.runs)
    path = os.path.join(out_dir, "run_history")
    history.append_run_history(rows, path)
    history.append_run_history(rows, path)
    return history.read_run_history(tables.spark, path)


def export_round_trip(tables: Tables, out_dir: str) -> DataFrame:
    """Write the published export, validation log and processing log, and read the export back."""
    acq = Acquisition(tables)
    results = acq.store_results_full.select(*acq.store_results.columns, "pass_no")
    exports.write_export(reports.format_export(results, keep=("run_key", "pass_no")), os.path.join(out_dir, "export"))
    exports.write_csv_with_bom(roster.validation_log(tables.roster), os.path.join(out_dir, "validation_log", "csv"))
    roster.validation_log(tables.roster).write.mode("overwrite").parquet(os.path.join(out_dir, "validation_log", "parquet"))
    log = reports.processing_log(acq.pass_outcomes, acq.listing_counts)
    exports.write_csv_with_bom(log, os.path.join(out_dir, "processing_log", "csv"))
    log.write.mode("overwrite").parquet(os.path.join(out_dir, "processing_log", "parquet"))
    return exports.read_export(tables.spark, os.path.join(out_dir, "export", "csv"))


# ----------------------------------------------------------------- live views

def _feed_stream(tables: Tables, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_of(tables.spark, os.path.join(tables.folder, "outcome_feed.parquet"), max_files_per_trigger)


def valid_totals(tables: Tables) -> DataFrame:
    stores = roster.stores_of_runs(roster.valid_stores(tables.roster), tables.runs)
    return stores.groupBy("run_key").agg(F.count("*").alias("total"))


def follow_progress(tables: Tables, events: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table ``out_dir``/progress current while a stream of outcome events runs.

    Every 15 seconds, unless another trigger is given, the progress of all runs becomes a
    new version of the table (``exports.current_table``). Late events always count. Started
    again with the same ``out_dir``, it goes on where it stopped.
    """
    totals = valid_totals(tables)
    return feed.keep_counts(events, out_dir, {"progress": lambda counts: feed.counted_progress(counts, totals)},
                            trigger or {"processingTime": feed.PROGRESS_INTERVAL})


def live_progress(tables: Tables, out_dir: str) -> DataFrame:
    """Progress per run after streaming the outcome feed to its end."""
    follow_progress(tables, _feed_stream(tables), out_dir, {"availableNow": True}).awaitTermination()
    return exports.current_table(tables.spark, os.path.join(out_dir, "progress"))


def follow_snapshots(events: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table ``out_dir``/snapshots current while a stream of outcome events runs.

    A snapshot has its final counts once an event more than an hour past the end of its own hour
    was seen; the column ``closed`` then turns true. Later events for that hour are dropped.
    """
    return feed.keep_counts(events, out_dir, {"snapshots": feed.counted_snapshots}, trigger or {"processingTime": feed.PROGRESS_INTERVAL},
                            feed.SNAPSHOT_WATERMARK)


def live_snapshots(tables: Tables, out_dir: str) -> DataFrame:
    """Scheduled snapshots per run after streaming the outcome feed to its end."""
    follow_snapshots(_feed_stream(tables), out_dir, {"availableNow": True}).awaitTermination()
    return exports.current_table(tables.spark, os.path.join(out_dir, "snapshots")).drop("closed")


def live_error_alerts(tables: Tables, out_dir: str) -> DataFrame:
    """Failure alerts per batch after streaming the outcome feed to its end."""
    feed.keep_alerts(_feed_stream(tables), out_dir, {"availableNow": True}).awaitTermination()
    return feed.landed_alerts(tables.spark, out_dir)


def live_store_results(tables: Tables, max_files_per_trigger: int | None = None) -> DataFrame:
    """Published store results after streaming the landed responses to the end."""
    work = shared_dir(tables.spark, "stream_store_results")
    stream = stream_of(tables.spark, os.path.join(tables.folder, "search_responses.parquet"), max_files_per_trigger)
    out = published.publish_stream(tables, stream, work)
    schema = tables.spark.read.parquet(out).drop("batch_id").schema
    return published.current_results(landed(tables.spark, out, schema))
