"""Retry, merge and resume: set operations over exports, outcomes and dead letters.

The published export of a run is re-read with every column a string. Its
error rows are reduced to one record per store code, recomputed from the
next pass's responses, and merged back: error rows of retried codes are
replaced, and the last row per code survives. Rows without a code all
survive, after the others. Placeholder codes shared by many stores are hot
keys, so "last per code" is an aggregate (partial, skew-proof) joined back,
never a window over the code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import clean, strip
from storepulse.operators.ordinal import with_ordinal
from storepulse.operators.roster import sql_trimmed
from storepulse.operators.reports import EXPORT_TIME_FORMAT, STATUS_LABELS, status_label

ERROR_LABEL = STATUS_LABELS["error"]
IDENTITY = ("store_code", "company_name", "store_name", "city_ward_name")
# Export columns carried through a merge, in output order.
MERGE_COLUMNS = ("store_code", "store_name", "city_ward_name", "company_name", "query_string",
                 "acquisition_date_and_time", "has_job_listing", "job_count", "job_title", "job_url", "status")


# Reference statement of extract_error_rows in DuckDB SQL over prior_export.
EXTRACT_ERROR_ROWS_SQL = f"""
SELECT export_row, store_code, company_name, store_name, city_ward_name
FROM prior_export
WHERE {sql_trimmed("status")} = '{ERROR_LABEL}'
"""

# Reference statement of sanitize_error_rows in DuckDB SQL over prior_export.
SANITIZE_ERROR_ROWS_SQL = f"""
WITH e AS (
  SELECT export_row, {", ".join(f"{sql_trimmed(c)} AS {c}" for c in IDENTITY)}
  FROM ({EXTRACT_ERROR_ROWS_SQL})),
k AS (SELECT * FROM e WHERE store_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY export_row) = 1),
c AS (SELECT count(*) FILTER (WHERE store_code IS NULL) AS empty_ids,
             count(store_code) - count(DISTINCT store_code) AS duplicate_ids FROM e)
SELECT k.export_row, k.store_code, k.company_name, k.store_name, k.city_ward_name, c.empty_ids, c.duplicate_ids
FROM c LEFT JOIN k ON true
"""


def is_error_row(status) -> F.Column:
    return F.coalesce(strip(status) == ERROR_LABEL, F.lit(False))


def extract_error_rows(export: DataFrame) -> DataFrame:
    """Export rows whose trimmed status is the error label, identity values as stored."""
    if "status" not in export.columns:
        return export.sparkSession.createDataFrame(
            [], "export_row bigint, store_code string, company_name string, store_name string, city_ward_name string")
    missing = [c for c in IDENTITY if c not in export.columns]
    if missing:
        raise ValueError(f"export lacks identity columns: {missing}")
    return export.filter(is_error_row(F.col("status"))).select("export_row", *IDENTITY)


def sanitize_error_rows(errors: DataFrame) -> DataFrame:
    """Trimmed error records, one per case-sensitive store code (the earliest), with drop counts.

    Every output row repeats ``empty_ids`` and ``duplicate_ids``; with no
    records left a single row with NULL identity carries the counts.
    """
    t = errors.select("export_row", *[clean(F.col(c)).alias(c) for c in IDENTITY])
    kept = t.filter(F.col("store_code").isNotNull()).groupBy("store_code").agg(
        F.min_by(F.struct("export_row", *IDENTITY[1:]), F.col("export_row")).alias("r"), F.count("*").alias("_n"))
    counts = t.agg(
        F.count_if(F.col("store_code").isNull()).alias("empty_ids"),
        (F.count("store_code") - F.count_distinct("store_code")).alias("duplicate_ids"),
        F.count("store_code").alias("_records"),
    )
    records = kept.select(F.col("r.export_row").alias("export_row"), "store_code",
                          *[F.col("r")[c].alias(c) for c in IDENTITY[1:]])
    # The counts are one row, so they go to the records as values and not by a join.
    counted = records.withColumns({c: F.coalesce(counts.select(c).scalar(), F.lit(0)) for c in ("empty_ids", "duplicate_ids")})
    none_left = counts.filter(F.col("_records") == 0).select(
        *[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in records.columns], "empty_ids", "duplicate_ids")
    return counted.unionByName(none_left)


def export_run(export: DataFrame, runs: DataFrame) -> DataFrame:
    """The run an export belongs to, matched on its acquisition time."""
    times = runs.select("run_key", F.date_format("fetched_at", EXPORT_TIME_FORMAT).alias("acquisition_date_and_time"))
    return export.select(strip(F.col("acquisition_date_and_time")).alias("acquisition_date_and_time")).distinct().join(
        times, "acquisition_date_and_time")


def retry_results(records: DataFrame, export: DataFrame, run_stores: DataFrame, retried_results: DataFrame) -> DataFrame:
    """One row per sanitized record with its recomputed status.

    ``retried_results`` are store results computed from the next pass only
    (see ``plans.recovery``); records without a matching store, or whose
    store has no decided next-pass outcome, are errors.
    """
    recs = records.filter(F.col("export_row").isNotNull())
    times = export.select("export_row", "acquisition_date_and_time", "company_name", "has_job_listing", "job_title", "job_url")
    stores = run_stores.select(
        "store_idx", *[clean(F.col(c)).alias("_s_" + c) for c in ("store_code", "store_name", "city_ward_name")])
    cond = [recs[c].eqNullSafe(stores["_s_" + c]) for c in ("store_code", "store_name", "city_ward_name")]
    matched = recs.join(stores, cond, "left").groupBy("export_row").agg(F.min("store_idx").alias("store_idx"))
    res = retried_results.select("store_idx", F.col("status").alias("_status"), F.col("query_string").alias("_q"),
                                 F.col("job_count").alias("_jobs"), F.col("job_title").alias("_title"),
                                 F.col("job_url").alias("_url"), F.col("has_job_listing").alias("_has"))
    out = recs.join(matched, "export_row", "left").join(res, "store_idx", "left").join(
        times.withColumnRenamed("company_name", "_export_company"), "export_row", "left")
    decided = F.col("_status").isNotNull() & (F.col("_status") != "pending")
    status = F.when(decided, F.col("_status")).otherwise(F.lit("error"))
    return out.select(
        "export_row", "store_code", "store_name", "city_ward_name", status.alias("status"),
        F.when(decided, F.col("_q")).alias("query_string"),
        F.when(decided, F.col("_jobs")).otherwise(F.lit(0)).cast("bigint").alias("job_count"),
        "acquisition_date_and_time",
        F.coalesce(F.col("company_name"), F.col("_export_company")).alias("company_name"),
        F.when(decided, F.col("_has")).otherwise(F.lit(False)).alias("has_job_listing"),
        F.when(decided, F.col("_title")).alias("job_title"), F.when(decided, F.col("_url")).alias("job_url"),
    )


def retry_rows_in_export_layout(retried: DataFrame) -> DataFrame:
    """Retry rows rendered like export rows (strings, Japanese status)."""
    return retried.select(
        "export_row", "store_code", "store_name", "city_ward_name", "company_name", "query_string",
        "acquisition_date_and_time",
        F.upper(F.col("has_job_listing").cast("string")).alias("has_job_listing"),
        F.col("job_count").cast("string").alias("job_count"), "job_title", "job_url",
        status_label(F.col("status")).alias("status"),
    )


def merge_retry_results(export: DataFrame, retry_rows: DataFrame) -> DataFrame:
    """Replace retried error rows, append retry rows, keep the last row per code.

    Order of the result: rows with a code in their merged order, then rows
    without a code in theirs; ``merged_pos`` numbers them from 0. Merging
    the result again with the same retry rows changes nothing.
    """
    retried_codes = retry_rows.select(strip(F.col("store_code")).alias("_code")).filter(F.length("_code") > 0).distinct()
    prior = export.select("export_row", *MERGE_COLUMNS).withColumns({"_src": F.lit(0), "_code": clean(F.col("store_code"))})
    replaced = prior.join(retried_codes, "_code", "left_semi").filter(is_error_row(F.col("status")))
    prior = prior.join(replaced.select("export_row", F.lit(True).alias("_gone")), "export_row", "left").filter(
        F.col("_gone").isNull()).drop("_gone")
    retry = retry_rows.select("export_row", *MERGE_COLUMNS).withColumns({"_src": F.lit(1), "_code": clean(F.col("store_code"))})
    rows = prior.unionByName(retry).withColumn(
        "_seq", F.col("_src").cast("bigint") * F.lit(1 << 40) + F.col("export_row"))
    with_code = rows.filter(F.col("_code").isNotNull())
    last = with_code.groupBy("_code").agg(F.max("_seq").alias("_seq"))
    survivors = with_code.join(last, ["_code", "_seq"], "left_semi").withColumn("_order", F.col("_seq"))
    no_code = rows.filter(F.col("_code").isNull()).withColumn("_order", F.lit(1 << 42) + F.col("_seq"))
    merged = with_ordinal(survivors.unionByName(no_code), "_order", "merged_pos")
    return merged.select("merged_pos", *MERGE_COLUMNS)


def retry_audit(errors: DataFrame, records: DataFrame, retried: DataFrame, export: DataFrame,
                merged: DataFrame) -> DataFrame:
    """One row of retry counts, or the reason the merge was skipped."""
    e = errors.agg(F.count("*").alias("errors_found"))
    r = records.agg(F.count("export_row").alias("retried"))
    o = retried.agg(F.count_if(F.col("status").isin("success", "no_result")).alias("succeeded"),
                    F.count_if(F.col("status") == "error").alias("failed"), F.count("*").alias("_retry_rows"))
    b = export.agg(F.count("*").alias("rows_before"))
    a = merged.agg(F.count("*").alias("rows_after"))
    counts = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), (e, r, o, b, a))
    row = counts.agg(*(F.max(c).alias(c) for c in counts.columns))
    skip = F.when(F.col("errors_found") == 0, F.lit("no_error_rows")).when(F.col("retried") == 0, F.lit("no_sanitized_records"))
    return row.select(
        F.col("errors_found").cast("bigint"), F.col("retried").cast("bigint"),
        F.when(skip.isNull(), F.col("succeeded")).otherwise(0).cast("bigint").alias("succeeded"),
        F.when(skip.isNull(), F.col("failed")).otherwise(0).cast("bigint").alias("failed"),
        F.when(skip.isNull(), F.col("rows_before") + F.col("_retry_rows") - F.col("rows_after")).otherwise(0)
        .cast("bigint").alias("removed"),
        F.col("rows_before").cast("bigint"),
        F.when(skip.isNull(), F.col("rows_after")).otherwise(F.col("rows_before")).cast("bigint").alias("rows_after"),
        skip.alias("skip_reason"),
    )


def pending_stores(run_stores: DataFrame, pass_outcomes: DataFrame, dead_letters: DataFrame,
                   include_failed: bool = False) -> DataFrame:
    """Stores not finished in pass 1, dead-lettered ones first, then by index (resume order)."""
    p1 = pass_outcomes.filter(F.col("pass_no") == 1)
    done = p1.filter(F.col("status") != "pending")
    if include_failed:
        done = done.filter(F.col("status") != "error")
    todo = run_stores.select("run_key", "store_idx").join(done.select("run_key", "store_idx"), ["run_key", "store_idx"], "left_anti")
    dl = dead_letters.select("run_key", F.col("index").alias("store_idx"), F.lit(True).alias("dead_lettered")).distinct()
    flagged = todo.join(dl, ["run_key", "store_idx"], "left").withColumn(
        "dead_lettered", F.coalesce(F.col("dead_lettered"), F.lit(False)))
    keyed = flagged.withColumn("_order", F.when(F.col("dead_lettered"), 0).otherwise(F.lit(1 << 40)) + F.col("store_idx"))
    return with_ordinal(keyed, "_order", "resume_pos", ("run_key",)).select("run_key", "store_idx", "resume_pos", "dead_lettered")


def update_dead_letters(dead_letters: DataFrame, pass_outcomes: DataFrame, run_stores: DataFrame) -> DataFrame:
    """Dead letters after a run: failures added (newest error wins), recovered stores removed."""
    decided = pass_outcomes.filter(F.col("status") != "pending")
    latest = decided.groupBy("run_key", "store_idx").agg(
        F.max_by(F.struct("status", "error"), F.col("pass_no")).alias("l"))
    ident = run_stores.select("run_key", "store_idx", *[clean(F.col(c)).alias(c) for c in IDENTITY])
    failed = latest.filter(F.col("l.status") == "error").join(ident, ["run_key", "store_idx"]).select(
        "run_key", F.col("store_idx").alias("index"), *IDENTITY, F.col("l.error").alias("error"))
    finished = latest.filter(F.col("l.status") != "error").select("run_key", F.col("store_idx").alias("index"))
    kept = dead_letters.select("run_key", "index", *IDENTITY, "error").join(
        failed.select("run_key", "index"), ["run_key", "index"], "left_anti").join(finished, ["run_key", "index"], "left_anti")
    return kept.unionByName(failed)
