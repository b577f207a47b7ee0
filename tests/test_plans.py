"""Physical-plan checks: Python only in the HTML passes, no single-partition
steps, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import re

from storepulse.operators.listings import extract_search_listings
from storepulse.plans import catalog
from storepulse.sources.tables import Tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_results_plan(spark, small_dir):
    plan = physical(catalog.store_results(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_html_pass_is_the_only_python(spark, small_dir):
    plan = physical(extract_search_listings(Tables(spark, small_dir).responses))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = physical(catalog.enrich_detail_pages(spark, small_dir))
    assert plan.count("MapInArrow") == 1


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = physical(catalog.provider_failure_rates(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "query" not in schema and "received_at" not in schema
    plan = physical(catalog.listings_from_json(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(provider,json\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(http_status,200\)", plan)


def test_error_records_are_counted_without_a_nested_loop(spark, small_dir):
    assert "NestedLoop" not in physical(catalog.sanitize_error_rows(spark, small_dir))
