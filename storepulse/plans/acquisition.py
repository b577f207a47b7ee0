"""The acquisition run as one lazily built graph of DataFrames.

``Acquisition`` wires the operators together for a folder of landed tables
(optionally restricted to one run). Every attribute is a DataFrame built on
first use, so a query only plans the part of the graph it needs, and
sub-results shared by several outputs are built once per object.

Shuffles, in order: the store de-duplication key, the request key of the
response attempts, (run, URL) for detail-page enrichment, and the store key
for the final reduction. The raw HTML never crosses a shuffle: pages are
parsed where they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.places import brand_alias
from storepulse.operators import coverage, listings, outcomes, pages, roster, search_terms
from storepulse.session import materialize
from storepulse.sources.tables import Tables, filter_run

STORE_RESULT_COLUMNS = (
    "run_key", "store_idx", "company_name", "store_name", "city_ward_name", "store_code", "query_string",
    "fetched_at", "has_job_listing", "job_count", "indeed_listed", "baitoru_listed", "mynavi_baito_listed",
    "other_media_count", "job_title", "job_url", "job_type", "status",
)
LISTING_COLUMNS = ("response_id", "run_key", "pos", "provider", "title", "company", "location", "url",
                   "job_type", "posted_date", "salary", "minimum_qualifications")


class Acquisition:
    """Lazily built outputs of one or all acquisition runs under a table folder.

    ``run_key`` restricts every table to one run; ``None`` processes all runs
    at once (the results carry ``run_key``). ``char_limit`` and
    ``max_variants`` shape the search variants; ``use_jp_names=False`` and
    ``force_job_suffix=True`` give the retry flavour of the variants.
    ``responses`` replaces the landed responses (a streaming job passes a
    micro-batch) and ``only_stores`` limits the stores computed. ``find_pages``
    gives the enriched detail pages that a table of listings links to, where
    they are stored already; otherwise all landed pages are parsed.
    """

    def __init__(self, tables: Tables, run_key: str | None = None, *, char_limit: int = 150,
                 max_variants: int = 5, use_jp_names: bool = True, force_job_suffix: bool | None = None,
                 passes: tuple[int, ...] | None = None, responses: DataFrame | None = None,
                 only_stores: DataFrame | None = None, find_pages: Callable[[DataFrame], DataFrame] | None = None):
        self.tables = tables
        self._find_pages = find_pages
        self._responses = responses
        self._only_stores = only_stores
        self.run_key = run_key
        self.char_limit = char_limit
        self.max_variants = max_variants
        self.use_jp_names = use_jp_names
        self.force_job_suffix = force_job_suffix
        self.passes = passes

    # ---------------------------------------------------------------- inputs

    @cached_property
    def runs(self) -> DataFrame:
        return filter_run(self.tables.runs, self.run_key)

    @cached_property
    def valid_stores(self) -> DataFrame:
        return roster.valid_stores(self.tables.roster)

    @cached_property
    def run_stores(self) -> DataFrame:
        """Valid stores of each run with their ranked variants and base query."""
        stores = roster.stores_of_runs(self.valid_stores, self.runs)
        if self._only_stores is not None:
            stores = stores.join(self._only_stores.select("run_key", "store_idx"), ["run_key", "store_idx"], "left_semi")
        forced = F.col("force_job_suffix") if self.force_job_suffix is None else F.lit(self.force_job_suffix)
        arr = search_terms.query_variant_array(
            stores, self.char_limit, self.max_variants, use_jp_names=self.use_jp_names, force_job_suffix=forced)
        single = (F.col("pages") == 1) & (F.col("limit_per_query") == 1)
        return stores.withColumns({
            "variants": F.when(single, F.slice(arr, 1, 1)).otherwise(arr),
            "base_query": search_terms.base_query(F.col("store_name"), F.col("city_ward_name"), self.char_limit),
            "brand_alias": brand_alias(F.col("store_name")),
            "result_limit": (F.col("pages") * F.col("limit_per_query")).cast("int"),
        })

    @cached_property
    def responses(self) -> DataFrame:
        """De-duplicated responses of the selected run(s), with the run's result limit."""
        source = self._responses if self._responses is not None else self.tables.responses
        r = filter_run(source, self.run_key)
        if self._only_stores is not None:
            wanted = self._only_stores.select("run_key", F.col("store_idx").alias("row_index"))
            r = r.join(wanted, ["run_key", "row_index"], "left_semi")
        if self.passes is not None:
            r = r.filter(F.col("pass_no").isin(*self.passes))
        limits = self.runs.select("run_key", (F.col("pages") * F.col("limit_per_query")).cast("int").alias("result_limit"))
        return r.join(limits, "run_key")

    @cached_property
    def detail_pages(self) -> DataFrame:
        """Detail-page fetches of the selected run(s); with ``only_stores``, just
        those of the URLs the stores' listings link to."""
        pages = filter_run(self.tables.detail_pages, self.run_key)
        if self._only_stores is not None:
            urls = self.html_listings.select("run_key", "url").filter(F.col("url").isNotNull()).distinct()
            pages = pages.join(urls, ["run_key", "url"], "left_semi")
        return pages

    # ---------------------------------------------------------------- listings

    @cached_property
    def raw_listings(self) -> DataFrame:
        found = listings.extract_search_listings(self.responses, F.col("result_limit"), keep=("run_key", "result_limit"))
        # Looking up pages reads the listings once more, so they are stored first.
        return materialize(found, "raw_listings") if self._find_pages else found

    @cached_property
    def enrichment(self) -> DataFrame:
        if self._find_pages:
            return self._find_pages(self.html_listings)
        return pages.enrich_detail_pages(self.detail_pages)

    @cached_property
    def html_listings(self) -> DataFrame:
        return self.raw_listings.filter(F.col("provider") == "html")

    @cached_property
    def final_listings(self) -> DataFrame:
        """Listings as published: enriched HTML listings and limited JSON listings."""
        html = outcomes.enrich_listings(self.html_listings, self.enrichment).withColumn("provider", F.lit("html"))
        js = self.raw_listings.filter(F.col("provider") == "json").withColumn("salary", F.lit(None).cast("string"))
        return materialize(html.select(*LISTING_COLUMNS).unionByName(js.select(*LISTING_COLUMNS)), "listings")

    @cached_property
    def listing_counts(self) -> DataFrame:
        return self.final_listings.groupBy("response_id").agg(F.count("*").alias("listings"))

    # ---------------------------------------------------------------- outcomes

    @cached_property
    def request_outcomes(self) -> DataFrame:
        return outcomes.request_outcomes(self.responses, self.listing_counts)

    @cached_property
    def variant_outcomes(self) -> DataFrame:
        return outcomes.resolve_provider_fallback(self.request_outcomes)

    @cached_property
    def pass_outcomes(self) -> DataFrame:
        """Outcome of every store and pass, stored once: the final outcomes, the
        processing log, dead letters, resume order and request waves all read it."""
        return materialize(outcomes.first_hit_per_store(self.run_stores, self.variant_outcomes, self.responses),
                           "pass_outcomes")

    @cached_property
    def latest_outcomes(self) -> DataFrame:
        mp = self.runs.select("run_key", "max_passes")
        return outcomes.latest_pass_outcomes(self.pass_outcomes.join(mp, "run_key"), F.col("max_passes"))

    @cached_property
    def hit_listings(self) -> DataFrame:
        """Published listings of each successful store, keyed by (run_key, store_idx)."""
        hits = self.latest_outcomes.filter(F.col("status") == "success").select("run_key", "store_idx", "response_id")
        return self.final_listings.join(hits, ["run_key", "response_id"])

    @cached_property
    def coverage(self) -> DataFrame:
        return coverage.store_media_coverage(self.hit_listings, ["run_key", "store_idx"])

    # ---------------------------------------------------------------- results

    @cached_property
    def store_results_full(self) -> DataFrame:
        """Store results plus the final pass and the outcome details used by reports."""
        lo = self.latest_outcomes.select(
            "run_key", "store_idx", "final_pass", "status", "query_string", "total_attempts", "error",
            "matched_query", "response_id", "decided_at")
        joined = (
            roster.identity(self.run_stores)
            .join(lo, ["run_key", "store_idx"], "left")
            .join(self.coverage, ["run_key", "store_idx"], "left")
        )
        success = F.col("status") == "success"
        count = F.when(success, F.coalesce(F.col("job_count"), F.lit(0))).otherwise(0).cast("bigint")

        def flag(c: str):
            return F.when(success, F.coalesce(F.col(c), F.lit(False))).otherwise(False)

        return joined.select(
            "run_key", "store_idx", "company_name", "store_name", "city_ward_name", "store_code",
            "query_string", "fetched_at", (count > 0).alias("has_job_listing"), count.alias("job_count"),
            flag("indeed_listed").alias("indeed_listed"), flag("baitoru_listed").alias("baitoru_listed"),
            flag("mynavi_baito_listed").alias("mynavi_baito_listed"),
            F.when(success, F.coalesce(F.col("other_media_count"), F.lit(0))).otherwise(0).cast("bigint").alias("other_media_count"),
            F.when(success, F.col("job_title")).alias("job_title"),
            F.when(success, F.col("job_url")).alias("job_url"),
            F.when(success, F.col("job_type")).alias("job_type"),
            F.coalesce(F.col("status"), F.lit("pending")).alias("status"),
            F.coalesce(F.col("final_pass"), F.lit(1)).alias("pass_no"),
            "total_attempts", "error", "matched_query", "brand_alias", "source_file",
            F.when(success, F.col("representative_media")).alias("representative_media"),
            "decided_at", "started_at", "finished_at", "batch_size",
        )

    @cached_property
    def store_results(self) -> DataFrame:
        """Exactly one row per valid store of each run (the flagship result)."""
        return self.store_results_full.select(*STORE_RESULT_COLUMNS)
