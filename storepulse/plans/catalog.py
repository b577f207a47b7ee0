"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``acquisition_runs.parquet``, ``store_roster.parquet``, ...) and returns the
job's result as a DataFrame over all runs in the folder, or over the one run
that ``run_key`` names, using default settings. Jobs that need a working folder (streams, written tables) take
one under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.media import attribute_media
from storepulse.functions.titles import clean_title
from storepulse.functions.encoding import repair_text
from storepulse.functions.extractors import minimum_qualifications, posted_date, salary
from storepulse.functions.job_types import classify_job_type, job_type_from_url
from storepulse.functions.urls import resolve_listing_url
from storepulse.operators import analytics, archive, coverage, employers, listings, outcomes, pages, passes, recovery, reports, roster, search_terms
from storepulse.plans.acquisition import Acquisition
from storepulse.plans import recovery as recovery_plan
from storepulse.plans import runs as run_plan
from storepulse.sources.dead_letters import read_dead_letters as parse_dead_letters
from storepulse.session import prepare, shared_dir
from storepulse.sources import envelopes
from storepulse.sources.tables import Tables


def _acq(spark: SparkSession, folder: str, **kwargs) -> Acquisition:
    return Acquisition(_tables(spark, folder), **kwargs)


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


# ----------------------------------------------------------------- roster

def validate_stores(spark: SparkSession, folder: str) -> DataFrame:
    return roster.validate_stores(_tables(spark, folder).roster)


def dedupe_stores(spark: SparkSession, folder: str) -> DataFrame:
    return roster.dedupe_stores(_tables(spark, folder).roster)


def validation_log(spark: SparkSession, folder: str) -> DataFrame:
    return roster.validation_log(_tables(spark, folder).roster)


# ----------------------------------------------------------------- search terms

def base_queries(spark: SparkSession, folder: str) -> DataFrame:
    return search_terms.base_queries(roster.valid_stores(_tables(spark, folder).roster))


def tag_brands(spark: SparkSession, folder: str) -> DataFrame:
    return search_terms.tag_brands(roster.valid_stores(_tables(spark, folder).roster))


def expand_query_variants(spark: SparkSession, folder: str) -> DataFrame:
    stores = roster.valid_stores(_tables(spark, folder).roster)
    return search_terms.expand_query_variants(stores, force_job_suffix=F.col("force_job_suffix"))


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    return search_terms.normalize_locations(roster.valid_stores(_tables(spark, folder).roster))


def build_search_requests(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    """Requests of every run, written with the stores and validation log under the checkpoint folder."""
    out = run_plan.write_search_requests(_tables(spark, folder), shared_dir(spark, "search_requests"), run_key)
    return out.select(*search_terms.REQUEST_COLUMNS[1:])


def search_requests(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return search_terms.distinct_search_requests(run_plan.search_requests_of_runs(_tables(spark, folder), run_key))


# ----------------------------------------------------------------- extraction

def listings_from_json(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listings_from_json(_tables(spark, folder).responses)


def listings_from_html(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listings_from_html(_tables(spark, folder).responses).drop("card_text")


def extract_search_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings of all responses, written under the checkpoint folder with the count of unreadable bodies."""
    return run_plan.write_search_listings(_tables(spark, folder), shared_dir(spark, "search_listings"))


def resolve_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    return listings.anchors(_tables(spark, folder).responses).select("response_id", "pos", "href", "url")


def filter_job_links(spark: SparkSession, folder: str) -> DataFrame:
    a = listings.anchors(_tables(spark, folder).responses)
    return a.filter(F.col("is_job_link")).select("response_id", "pos", "href")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return listings.extract_search_listings(_tables(spark, folder).responses)


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    modes = F.explode(F.array(F.lit("display"), F.lit("card"))).alias("mode")
    both = raw.select("response_id", "pos", "title", modes)
    return both.select("response_id", "pos", "mode",
                       F.when(F.col("mode") == "display", clean_title(F.col("title"), "display"))
                       .otherwise(clean_title(F.col("title"), "card")).alias("title"))


def repair_text_encoding(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("response_id", "pos", repair_text(F.col("title")).alias("title"),
                      repair_text(F.col("company")).alias("company"))


def classify_job_type_query(spark: SparkSession, folder: str) -> DataFrame:
    """Employment class of listing card text and descriptions, and of page body text."""
    raw = _raw(spark, folder)
    texts = raw.select(F.col("response_id").alias("source_id"), "pos", F.lit("listing").alias("source"),
                       F.coalesce(F.col("card_text"), F.col("description")).alias("text"))
    body = pages.parsed_pages(_tables(spark, folder).detail_pages).select(
        F.col("fetch_id").alias("source_id"), F.lit(0).alias("pos"), F.lit("page").alias("source"),
        F.col("body_text").alias("text"))
    return texts.unionByName(body).select("source", "source_id", "pos", classify_job_type(F.col("text")).alias("job_type"))


def job_type_from_url_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("response_id", "pos", "url", job_type_from_url(F.col("url")).alias("job_type"))


def extract_posted_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    text = F.when(F.col("provider") == "html", F.col("card_text")).otherwise(F.col("description"))
    return raw.select("response_id", "pos", posted_date(text).alias("posted_date"))


def extract_salaries(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("response_id", "pos", F.coalesce(salary(F.col("description")), salary(F.col("title")),
                                                       salary(F.col("url"))).alias("salary"))


def extract_qualifications(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    js = listings.listings_from_json(t.responses).select(
        (F.col("response_id") * 1000 + F.col("pos")).alias("source_id"), F.lit("listing").alias("source"),
        minimum_qualifications(F.col("description")).alias("minimum_qualifications"))
    body = pages.parsed_pages(t.detail_pages).select(
        F.col("fetch_id").alias("source_id"), F.lit("page").alias("source"),
        minimum_qualifications(repair_text(F.col("body_text"))).alias("minimum_qualifications"))
    return js.unionByName(body)


def attribute_media_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("response_id", "pos", attribute_media(resolve_listing_url(F.col("url")), F.col("company")).alias("media_name"))


# ----------------------------------------------------------------- detail pages

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.parsed_pages(_tables(spark, folder).detail_pages)


def postings_from_jsonld(spark: SparkSession, folder: str) -> DataFrame:
    return pages.postings_from_jsonld(_pages(spark, folder))


def postings_from_app_state(spark: SparkSession, folder: str) -> DataFrame:
    return pages.postings_from_app_state(_pages(spark, folder))


def job_type_from_scripts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.job_type_from_scripts(_pages(spark, folder))


def page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_metadata(_pages(spark, folder))


def enrich_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.enrich_detail_pages(_tables(spark, folder).detail_pages)


def enrichment_targets(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    hits = acq.request_outcomes.filter(F.col("outcome") == "hit").select("response_id")
    t = outcomes.enrichment_targets(acq.html_listings, F.col("result_limit")).join(hits, "response_id", "left_semi")
    return t.select("response_id", "pos", "url")


def enrich_listings(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).final_listings.filter(F.col("provider") == "html")


# ----------------------------------------------------------------- outcomes

def request_outcomes(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).request_outcomes.select(
        "run_key", "row_index", "pass_no", "variant_rank", "provider", "outcome", "attempts", "response_id", "message")


def resolve_provider_fallback(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).variant_outcomes.select(
        "run_key", "row_index", "pass_no", "variant_rank", "outcome", "provider", "response_id", "message")


def first_hit_per_store(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).pass_outcomes.select(
        "run_key", "store_idx", "pass_no", "status", "query_string", "attempted_queries", "matched_query",
        "attempts", "response_id", "error")


def latest_pass_outcomes(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).latest_outcomes.select(
        "run_key", "store_idx", "final_pass", "status", "query_string", "total_attempts")


def store_results(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return _acq(spark, folder, run_key=run_key).store_results


def _hit_listings(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    """Listings, as extracted, of the response that decided each hiring store."""
    acq = _acq(spark, folder, run_key=run_key)
    hits = acq.latest_outcomes.filter(F.col("status") == "success").select("run_key", "store_idx", "response_id")
    return acq.raw_listings.join(hits, ["run_key", "response_id"])


def representative_listing(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return coverage.representative_listing(_hit_listings(spark, folder, run_key), ["run_key", "store_idx"]).select(
        "run_key", "store_idx", "pos", "score", "job_title", "job_url")


def store_media_coverage(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return coverage.store_media_coverage(_hit_listings(spark, folder, run_key), ["run_key", "store_idx"]).drop("job_type", "representative_media")


def representative_media_flags(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return coverage.representative_media_flags(
        coverage.store_media_coverage(_hit_listings(spark, folder, run_key), ["run_key", "store_idx"]), ["run_key", "store_idx"])


# ----------------------------------------------------------------- reports

def processing_log(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    return reports.processing_log(acq.pass_outcomes, acq.listing_counts)


def publications_by_medium(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return reports.publications_by_medium(_acq(spark, folder, run_key=run_key).store_results)


def acquisition_run(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    """The whole run of every roster, with all outputs written under the checkpoint folder."""
    return run_plan.acquisition_run(_tables(spark, folder), shared_dir(spark, "acquisition_run"), run_key)


def append_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.run_history(_tables(spark, folder), shared_dir(spark, "run_history"))


def write_export(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.export_round_trip(_tables(spark, folder), shared_dir(spark, "export"))


def execution_summary(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return reports.execution_summary(run_plan.run_summary(_acq(spark, folder, run_key=run_key)))


def api_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.api_usage(t.responses, t.runs)


def batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.batch_outcomes(t.outcome_feed, t.runs)


def format_export(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return reports.format_export(_acq(spark, folder, run_key=run_key).store_results_full.orderBy("pass_no", "store_idx"))


# ----------------------------------------------------------------- recovery

def read_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return parse_dead_letters(_tables(spark, folder).dead_letter_lines)


def extract_error_rows(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.extract_error_rows(_tables(spark, folder).prior_export)


def sanitize_error_rows(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.sanitize_error_rows(recovery.extract_error_rows(_tables(spark, folder).prior_export))


def retry_results(spark: SparkSession, folder: str) -> DataFrame:
    return recovery_plan.ErrorRetry(_tables(spark, folder)).retried.select(
        "export_row", "store_code", "store_name", "city_ward_name", "status", "query_string", "job_count",
        "acquisition_date_and_time")


def merge_retry_results(spark: SparkSession, folder: str) -> DataFrame:
    return recovery_plan.ErrorRetry(_tables(spark, folder)).merged.select(
        "merged_pos", "store_code", "store_name", "city_ward_name", "status")


def retry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return recovery_plan.ErrorRetry(_tables(spark, folder)).audit


def error_retry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The export with its errors retried, written with the audit row under the checkpoint folder."""
    return recovery_plan.ErrorRetry(_tables(spark, folder)).write(shared_dir(spark, "error_retry"))


def pending_stores(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    dl = parse_dead_letters(acq.tables.dead_letter_lines)
    return recovery.pending_stores(acq.run_stores, acq.pass_outcomes, dl).drop("run_key")


def update_dead_letters(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return run_plan.rewrite_dead_letters(_tables(spark, folder), shared_dir(spark, "dead_letters"), run_key)


# ----------------------------------------------------------------- analytics

def hiring_by_city_board(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return analytics.hiring_by_city_board(_acq(spark, folder, run_key=run_key).store_results)


def brand_hiring_summary(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return analytics.brand_hiring_summary(_acq(spark, folder, run_key=run_key).store_results_full)


def duplicate_detail_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duplicate_detail_fetches(_tables(spark, folder).detail_pages)


def provider_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.provider_failure_rates(_tables(spark, folder).responses)


def late_responses(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    return analytics.late_responses(acq.tables.responses, acq.pass_outcomes, acq.runs)


def approx_companies_per_board(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.approx_companies_per_board(listings.extract_search_listings(t.responses, keep=("run_key",)))


def response_latency_quantiles(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    return analytics.response_latency_quantiles(acq.pass_outcomes, acq.runs)


def run_over_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    acq = _acq(spark, folder)
    return analytics.run_over_run_changes(acq.store_results, acq.runs)


def next_request_wave(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    reqs = run_plan.search_requests_of_runs(acq.tables)
    return analytics.next_request_wave(acq.run_stores, acq.pass_outcomes, acq.request_outcomes, reqs).drop("run_key")


def search_listings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    limit = analytics.SEARCH_LIMIT_DEFAULT
    raw = listings.extract_search_listings(t.responses, json_limit=analytics.clamp_search_limit(limit))
    return analytics.search_listings(t.responses, raw, limit)


def verify_employers(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    hits = acq.latest_outcomes.where("status = 'success'").select("run_key", "store_idx", "response_id")
    hiring = roster.identity(acq.run_stores).join(hits, ["run_key", "store_idx"])
    return employers.verify_employers(hiring, listings.extract_search_listings(acq.responses))


def hourly_pay_by_city(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return employers.hourly_pay_by_city(pages.parsed_pages(_acq(spark, folder, run_key=run_key).detail_pages))


# ----------------------------------------------------------------- passes and fetches

def _searched(acq: Acquisition) -> DataFrame:
    return passes.searched_passes(acq.pass_outcomes, acq.responses)


def store_results_by_pass(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    acq = _acq(spark, folder, run_key=run_key)
    return passes.store_results_by_pass(_searched(acq), acq.latest_outcomes, acq.listing_counts, acq.runs)


def search_variant_yield(spark: SparkSession, folder: str, run_key: str | None = None) -> DataFrame:
    return passes.search_variant_yield(_searched(_acq(spark, folder, run_key=run_key)))


def detail_fetch_savings(spark: SparkSession, folder: str) -> DataFrame:
    acq = _acq(spark, folder)
    return passes.detail_fetch_savings(acq.tables.detail_requests, acq.tables.responses, acq.pass_outcomes)


def land_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of newly landed envelopes, added to a table under the checkpoint folder."""
    t = _tables(spark, folder)
    return envelopes.land_detail_pages(t.page_envelopes, t.detail_requests, t.detail_pages, shared_dir(spark, "landed_pages"))


# ----------------------------------------------------------------- published files

def link_store_identities(spark: SparkSession, folder: str) -> DataFrame:
    return archive.link_store_identities(_tables(spark, folder).export_archive)


def store_hiring_history(spark: SparkSession, folder: str) -> DataFrame:
    files = _tables(spark, folder).export_archive
    return archive.store_hiring_history(files, archive.link_store_identities(files))


def reconcile_export(spark: SparkSession, folder: str) -> DataFrame:
    """The published export against the live feed; differing stores are written under the checkpoint folder."""
    return run_plan.write_reconciliation(_tables(spark, folder), shared_dir(spark, "reconciliation"))


# ----------------------------------------------------------------- streams

def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.live_progress(_tables(spark, folder), shared_dir(spark, "stream_progress"))


def scheduled_progress(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.live_snapshots(_tables(spark, folder), shared_dir(spark, "scheduled_progress"))


def stream_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.live_error_alerts(_tables(spark, folder), shared_dir(spark, "stream_error_alerts"))


def stream_store_results(spark: SparkSession, folder: str) -> DataFrame:
    return run_plan.live_store_results(_tables(spark, folder))

