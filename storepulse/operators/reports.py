"""Run reports built from store outcomes and results.

All reports are aggregates keyed by run (or run and batch), so they are
partial aggregations with tiny outputs; long-form metric tables are made
with ``stack`` instead of per-metric jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators import roster
from storepulse.operators.coverage import FLAG_COLUMNS
from storepulse.operators.ordinal import with_ordinal

# Japanese labels of statuses in the published export.
STATUS_LABELS = {"success": "成功", "no_result": "結果なし", "error": "エラー"}
# Run summary metrics and their Japanese labels, in report order.
SUMMARY_LABELS = (
    ("total_input_records", "入力件数"),
    ("valid_records", "有効件数"),
    ("skipped_records", "スキップ件数"),
    ("success_records", "成功件数"),
    ("no_result_records", "結果なし件数"),
    ("error_records", "エラー件数"),
    ("api_requests", "APIリクエスト数"),
    ("success_rate", "成功率"),
)
# Board mark used in the export for a listed board.
LISTED_MARK = "○"
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
FAILED_QUERIES_PER_BATCH = 15
FAILED_QUERY_CHARS = 500


# Reference statement of api_usage in DuckDB SQL over search_responses and acquisition_runs.
API_USAGE_SQL = """
WITH r AS (SELECT DISTINCT run_key, response_id, row_index, pass_no, variant_rank FROM search_responses)
SELECT a.run_key,
       coalesce((SELECT count(*) FROM (SELECT DISTINCT row_index, pass_no, variant_rank FROM r
                                      WHERE r.run_key = a.run_key)), 0) AS variants_tried,
       coalesce((SELECT count(DISTINCT response_id) FROM r WHERE r.run_key = a.run_key), 0) AS http_attempts,
       a.pages, a.limit_per_query
FROM acquisition_runs a
"""


# Reference statement of batch_outcomes in DuckDB SQL over outcome_feed and acquisition_runs.
BATCH_OUTCOMES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (feed_id) * FROM outcome_feed WHERE pass_no = 1),
s AS (SELECT run_key, row_index, row_number() OVER (PARTITION BY run_key ORDER BY row_index) - 1 AS ordinal
      FROM (SELECT DISTINCT run_key, row_index FROM e)),
k AS (SELECT e.*, CAST(floor(s.ordinal / a.batch_size) + 1 AS INTEGER) AS bnum
      FROM e JOIN s USING (run_key, row_index) JOIN acquisition_runs a USING (run_key))
SELECT run_key, bnum AS batch_num, run_key || '-batch-' || printf('%04d', bnum) AS label,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'no_result') AS no_result,
       count(*) FILTER (WHERE status = 'error') AS error,
       coalesce((list(substring(query_string, 1, {FAILED_QUERY_CHARS}) ORDER BY row_index, feed_id)
                 FILTER (WHERE status = 'error'))[1:{FAILED_QUERIES_PER_BATCH}], []) AS failed_queries
FROM k GROUP BY run_key, bnum
"""


def status_label(status):
    """Japanese label of a status; unknown values pass through."""
    out = status
    for key, label in STATUS_LABELS.items():
        out = F.when(status == key, F.lit(label)).otherwise(out)
    return out


def processing_log(pass_outcomes: DataFrame, listing_counts: DataFrame) -> DataFrame:
    """One row per decided (store, pass): attempted queries, match, jobs found, error."""
    counts = listing_counts.select("response_id", F.col("listings").alias("_jobs"))
    decided = pass_outcomes.filter(F.col("status") != "pending").join(counts, "response_id", "left")
    success = F.col("status") == "success"
    return decided.select(
        "run_key", "store_idx", "pass_no", "status",
        F.array_join(F.col("attempted_queries"), " | ").alias("attempted_queries"),
        "matched_query",
        F.when(success, F.coalesce(F.col("_jobs"), F.lit(0))).otherwise(0).cast("bigint").alias("jobs_found"),
        F.when(F.col("status") == "error", F.col("error")).alias("error"),
        (F.col("status") == "error").alias("in_error_list"),
    )


def publications_by_medium(store_results: DataFrame) -> DataFrame:
    """Stores per priority board (always listed) and 'Other' listings (only when above 0)."""
    agg = store_results.groupBy("run_key").agg(
        *[F.count_if(F.col(c)).alias(c) for c in FLAG_COLUMNS.values()],
        F.coalesce(F.sum("other_media_count"), F.lit(0)).cast("bigint").alias("other"),
    )
    pairs = [F.struct(F.lit(board).alias("media_name"), F.col(c).cast("bigint").alias("count"))
             for board, c in FLAG_COLUMNS.items()]
    pairs.append(F.struct(F.lit("Other").alias("media_name"), F.col("other").alias("count")))
    rows = agg.select("run_key", F.explode(F.array(*pairs)).alias("p")).select("run_key", "p.media_name", "p.count")
    return rows.filter((F.col("media_name") != "Other") | (F.col("count") > 0))


def input_counts(roster_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: non-empty roster lines and valid stores of its roster file."""
    lines = roster.non_empty_lines(roster_df).groupBy("source_file").agg(F.count("*").alias("total_input_records"))
    valid = roster.valid_stores(roster_df).groupBy("source_file").agg(F.count("*").alias("valid_records"))
    r = runs.select("run_key", F.col("roster_path").alias("source_file"))
    return (
        r.join(lines, "source_file", "left").join(valid, "source_file", "left")
        .select("run_key", F.coalesce("total_input_records", F.lit(0)).alias("total_input_records"),
                F.coalesce("valid_records", F.lit(0)).alias("valid_records"))
    )


def api_requests(responses: DataFrame) -> DataFrame:
    """Searches made per run: distinct (store line, pass, variant); retries and fallbacks excluded."""
    return responses.select("run_key", "row_index", "pass_no", "variant_rank").distinct().groupBy("run_key").agg(
        F.count("*").alias("api_requests"))


def run_summary(roster_df: DataFrame, runs: DataFrame, store_results: DataFrame, responses: DataFrame) -> DataFrame:
    """One summary row per run: inputs, validation, outcome counts, searches and success rate."""
    status = store_results.groupBy("run_key").agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_records") for s in ("success", "no_result", "error", "pending")])
    base = input_counts(roster_df, runs).join(status, "run_key", "left").join(api_requests(responses), "run_key", "left")
    zero = F.lit(0).cast("bigint")
    valid = F.col("valid_records").cast("bigint")
    rate = F.when(valid > 0, F.bround(F.col("success_records") / valid * 100, 2)).otherwise(F.lit(0.0))
    return base.select(
        "run_key", F.col("total_input_records").cast("bigint").alias("total_input_records"), valid.alias("valid_records"),
        (F.col("total_input_records") - valid).cast("bigint").alias("skipped_records"),
        *[F.coalesce(F.col(f"{s}_records"), zero).alias(f"{s}_records") for s in ("success", "no_result", "error", "pending")],
        F.coalesce(F.col("api_requests"), zero).alias("api_requests"),
        F.coalesce(rate, F.lit(0.0)).cast("double").alias("success_rate"),
    )


def execution_summary(summary: DataFrame) -> DataFrame:
    """The eight run metrics in long form with Japanese labels."""
    items = [F.struct(F.lit(m).alias("metric"), F.lit(label).alias("label"), F.col(m).cast("double").alias("value"))
             for m, label in SUMMARY_LABELS]
    return summary.select("run_key", F.explode(F.array(*items)).alias("m")).select("run_key", "m.metric", "m.label", "m.value")


def api_usage(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: search variants tried over all passes and HTTP attempts, with the run's settings."""
    variants = api_requests(responses).withColumnRenamed("api_requests", "variants_tried")
    attempts = responses.select("run_key", "response_id").distinct().groupBy("run_key").agg(
        F.count("*").alias("http_attempts"))
    return (
        runs.select("run_key", "pages", "limit_per_query")
        .join(variants, "run_key", "left").join(attempts, "run_key", "left")
        .select("run_key", F.coalesce("variants_tried", F.lit(0)).cast("bigint").alias("variants_tried"),
                F.coalesce("http_attempts", F.lit(0)).cast("bigint").alias("http_attempts"),
                F.col("pages").cast("int").alias("pages"), F.col("limit_per_query").cast("int").alias("limit_per_query"))
    )


def batch_outcomes(feed: DataFrame, runs: DataFrame, max_queries: int = FAILED_QUERIES_PER_BATCH,
                   max_chars: int = FAILED_QUERY_CHARS) -> DataFrame:
    """Status counts per consecutive group of stores (pass 1), with the first failed queries.

    Stores are numbered in ``row_index`` order within the run (exact ordinal,
    no single-task sort) and cut into groups of the run's ``batch_size``.
    """
    first_pass = feed.filter(F.col("pass_no") == 1).drop("batch_num")
    stores = first_pass.select("run_key", "row_index").distinct()
    numbered = with_ordinal(stores, "row_index", "ordinal", ("run_key",))
    sized = numbered.join(runs.select("run_key", "batch_size"), "run_key")
    batch = (F.floor(F.col("ordinal") / F.col("batch_size")) + 1).cast("int")
    keyed = first_pass.join(sized.select("run_key", "row_index", batch.alias("batch_num")), ["run_key", "row_index"])
    agg = keyed.groupBy("run_key", "batch_num").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("success", "no_result", "error")],
        F.sort_array(F.collect_list(F.when(F.col("status") == "error", F.struct("row_index", "feed_id", "query_string")))).alias("_f"),
    )
    return agg.select(
        "run_key", "batch_num",
        F.concat(F.col("run_key"), F.lit("-batch-"), F.format_string("%04d", "batch_num")).alias("label"),
        "success", "no_result", "error",
        F.transform(F.slice(F.col("_f"), 1, max_queries), lambda x: F.substring(x["query_string"], 1, max_chars)).alias("failed_queries"),
    )


def format_export(store_results: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The published layout: Japanese labels, ISO-8601 UTC time with milliseconds, board marks.

    ``keep`` columns (such as run_key and pass_no, used to order and
    partition the written file) follow the published ones. The session time
    zone must be UTC (``storepulse.session`` sets it).
    """
    def mark(c):
        return F.when(F.col(c), F.lit(LISTED_MARK)).otherwise(F.lit(""))

    return store_results.select(
        "store_idx", "company_name", "store_name", "city_ward_name", "store_code", "query_string",
        F.date_format("fetched_at", EXPORT_TIME_FORMAT).alias("acquisition_date_and_time"),
        "has_job_listing", "job_count",
        mark("indeed_listed").alias("indeed_listed"), mark("baitoru_listed").alias("baitoru_listed"),
        mark("mynavi_baito_listed").alias("mynavi_baito_listed"),
        "other_media_count", "job_title", "job_url", "job_type", status_label(F.col("status")).alias("status"),
        *keep,
    )
