"""Audits of passes, variants and page fetches, on built rows."""

from __future__ import annotations

from storepulse.operators import passes
from storepulse.plans import catalog

PASSES = "run_key string, store_idx bigint, pass_no int, status string, response_id bigint, stop_rank int"


def test_yield_by_variant(spark):
    searched = spark.createDataFrame([("r", 1, 1, "success", 1, 1), ("r", 2, 1, "no_result", 2, 2), ("r", 3, 1, "error", 3, 0),
                                      ("r", 4, 1, "pending", None, 1), ("r", 5, 1, "success", 4, 0), ("s", 1, 1, "no_result", 5, 0)], PASSES)
    got = {(r.run_key, r.variant_rank): tuple(r)[2:] for r in passes.search_variant_yield(searched).collect()}
    assert got == {("r", 0): (5, 1, 3, 1, 0, 0.2, 0.5), ("r", 1): (3, 1, 1, 0, 1, 1 / 3, 1.0), ("r", 2): (1, 0, 1, 0, 0, 0.0, 1.0),
                   ("s", 0): (1, 0, 1, 0, 0, 0.0, None)}


def test_fetches_that_could_be_saved(spark):
    stops = spark.createDataFrame([("r", 1, 1, "success", 10, 0), ("r", 2, 1, "no_result", 20, 0)], PASSES)
    responses = spark.createDataFrame([(10, "r", 1, 1, 0), (11, "r", 1, 1, 1), (11, "r", 1, 1, 1), (21, "r", 2, 1, 1)],
                                      "response_id bigint, run_key string, row_index bigint, pass_no int, variant_rank int")
    requests = spark.createDataFrame(
        [("r", "a", 10), ("r", "a", None), ("r", "b", 10), ("r", "b", 11), ("r", "c", 11), ("s", "a", 99), ("s", "A", 21)],
        "run_key string, url string, response_id bigint")
    got = {r.run_key: tuple(r)[1:] for r in passes.detail_fetch_savings(requests, responses, stops).collect()}
    assert got == {"r": (5, 2, 1, 2, 0.6), "s": (2, 0, 0, 2, 0.0)}


def test_final_passes_agree_with_the_results(spark, odd_dir):
    by_pass = catalog.store_results_by_pass(spark, odd_dir).collect()
    results = {(r.run_key, r.store_idx): (r.status, r.job_count) for r in catalog.store_results(spark, odd_dir).collect()}
    final = [r for r in by_pass if r.is_final]
    assert final and len({(r.run_key, r.store_idx) for r in final}) == len(final)
    assert all(results[r.run_key, r.store_idx] == (r.status, r.job_count) for r in final)
    assert all(r.job_count == 0 for r in by_pass if r.status != "success")
