"""Landed attempts to request, variant and store outcomes, on built rows,
and the flagship invariants over the odd sample tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from storepulse.operators import outcomes, roster
from storepulse.plans import catalog

RESPONSE_SCHEMA = ("run_key string, row_index bigint, pass_no int, variant_rank int, provider string, "
                   "provider_rank int, attempt_no int, response_id bigint, received_at timestamp, "
                   "http_status int, body string, error string")
T0 = dt.datetime(2026, 1, 5, 1, 0, 0)


def attempts(spark, rows):
    """Rows of (row_index, variant_rank, provider, attempt_no, response_id, http_status, body, error)."""
    full = [("r", idx, 1, var, prov, 0 if prov == "html" else 1, att, rid, T0 + dt.timedelta(seconds=rid),
             status, body, err) for idx, var, prov, att, rid, status, body, err in rows]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


JOBS = json.dumps({"jobs_results": [{"title": "Crew"}]})
NO_RESULTS = json.dumps({"error": "Google hasn't returned any results for this query."})
QUOTA = json.dumps({"error": "Your account has run out of searches."})


def test_request_outcomes(spark):
    resp = attempts(spark, [
        (1, 0, "json", 1, 10, 500, None, None),
        (1, 0, "json", 2, 11, 200, JOBS, None),          # retried, then hit
        (2, 0, "json", 1, 20, 503, None, None),
        (2, 0, "json", 2, 21, 503, None, None),
        (2, 0, "json", 3, 22, None, None, "timeout"),    # three retries: error
        (3, 0, "json", 1, 30, None, None, "reset"),      # one retry so far: pending
        (4, 0, "json", 1, 40, 200, NO_RESULTS, None),    # no-results error: empty
        (5, 0, "json", 1, 50, 404, None, None),          # 4xx: error at once
        (5, 0, "json", 2, 51, 200, JOBS, None),          # ignored after the decision
        (6, 0, "json", 1, 60, 200, QUOTA, None),         # other body error: error
        (7, 0, "html", 1, 70, 200, "{}", None),          # html page with no listings: empty
        (7, 0, "html", 1, 70, 200, "{}", None),          # exact re-landed copy
    ])
    counts = spark.createDataFrame([(11, 1), (51, 1)], "response_id bigint, listings bigint")
    got = {r.row_index: r for r in outcomes.request_outcomes(resp, counts).collect()}
    assert {k: (v.outcome, v.attempts) for k, v in got.items()} == {
        1: ("hit", 2), 2: ("error", 3), 3: ("pending", 1), 4: ("empty", 1), 5: ("error", 1), 6: ("error", 1),
        7: ("empty", 1)}
    assert got[1].response_id == 11
    assert got[2].message == "timeout"
    assert "run out" in got[6].message
    assert got[4].message is None


def test_provider_fallback(spark):
    rows = [
        # (row_index, provider, outcome, response_id, message)
        (1, "html", "empty", 10, None), (1, "json", "hit", 11, None),      # an empty first provider wins
        (2, "html", "error", 20, "HTTP 500"), (2, "json", "hit", 21, None),
        (3, "html", "error", 30, "a"), (3, "json", "error", 31, "b"),
        (4, "html", "pending", None, None), (4, "json", "hit", 41, None),  # earlier provider still pending
        (5, "html", "error", 50, "a"),                                     # fallback not landed yet
    ]
    df = spark.createDataFrame(
        [("r", i, 1, 0, p, 0 if p == "html" else 1, o, rid, m, T0) for i, p, o, rid, m in rows],
        "run_key string, row_index bigint, pass_no int, variant_rank int, provider string, provider_rank int, "
        "outcome string, response_id bigint, message string, received_at timestamp")
    got = {r.row_index: r for r in outcomes.resolve_provider_fallback(df).collect()}
    assert (got[1].outcome, got[1].provider, got[1].response_id) == ("empty", "html", 10)
    assert (got[2].outcome, got[2].provider, got[2].response_id) == ("hit", "json", 21)
    assert (got[3].outcome, got[3].provider, got[3].message) == ("error", None, "a | b")
    assert got[4].outcome == "pending"
    assert got[5].outcome == "pending"


def test_store_results_invariants(spark, odd_dir):
    results = catalog.store_results(spark, odd_dir)
    rows = results.collect()
    keys = [(r.run_key, r.store_idx) for r in rows]
    assert len(keys) == len(set(keys))
    runs = spark.read.parquet(os.path.join(odd_dir, "acquisition_runs.parquet"))
    stores = roster.stores_of_runs(roster.valid_stores(spark.read.parquet(os.path.join(odd_dir, "store_roster.parquet"))),
                                   runs)
    assert len(rows) == stores.count()
    for r in rows:
        assert r.status in ("success", "no_result", "error", "pending")
        assert r.has_job_listing == (r.job_count > 0)
        if r.status != "success":
            assert r.job_count == 0 and r.other_media_count == 0
            assert not (r.indeed_listed or r.baitoru_listed or r.mynavi_baito_listed)
            assert r.job_title is None and r.job_url is None
        assert r.fetched_at is not None


def test_run_summary_reconciles(spark, odd_dir):
    summary = catalog.acquisition_run(spark, odd_dir).collect()
    assert summary
    for s in summary:
        assert s.valid_records == s.success_records + s.no_result_records + s.error_records + s.pending_records
        assert s.total_input_records == s.valid_records + s.skipped_records
        expected = round(s.success_records / s.valid_records * 100, 2) if s.valid_records else 0.0
        assert abs(s.success_rate - expected) <= 0.01


def test_latest_pass_replaces_errors(spark, small_dir):
    latest = catalog.latest_pass_outcomes(spark, small_dir)
    passes = catalog.first_hit_per_store(spark, small_dir)
    keyed = latest.groupBy("run_key", "store_idx").count()
    assert keyed.filter(F.col("count") > 1).count() == 0
    # A final pass-2 outcome only exists where pass 1 failed.
    p1 = passes.filter(F.col("pass_no") == 1).select("run_key", "store_idx", F.col("status").alias("p1"))
    moved = latest.filter(F.col("final_pass") == 2).join(p1, ["run_key", "store_idx"], "left")
    assert moved.filter(F.col("p1") != "error").count() == 0
