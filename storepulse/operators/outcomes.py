"""From landed HTTP attempts to one decided outcome per store.

The original service searched sequentially: retry a request, fall back to
the next provider, move to the next search variant until one hits or
fails, and retry failed stores in a later pass. Here the same decisions are
reductions over the landed tables:

1. ``request_outcomes``: the attempts of one request (store, pass, variant,
   provider) reduce to hit, empty, error or pending.
2. ``resolve_provider_fallback``: providers in rank order; the first that
   did not fail decides the variant, even when it found nothing.
3. ``first_hit_per_store``: variants in rank order; the first that hits or
   fails stops the walk. Responses past the stop are ignored.
4. ``latest_pass_outcomes``: a failed pass is replaced by the next one.

A request with nothing decisive yet is *pending*, which is not the same as
*empty*: a store is only final once every earlier step has landed. Every
reduction groups by a request, variant or store key, so groups are bounded
by attempts x providers x variants and never by the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.functions.encoding import repair_text
from storepulse.functions.extractors import minimum_qualifications, posted_date, salary
from storepulse.functions.job_types import classify_job_type, job_type_from_url
from storepulse.functions.text import clean
from storepulse.functions.titles import is_generic_title
from storepulse.operators.listings import body_error, is_no_result_error
from storepulse.operators.search_terms import PROVIDERS

MAX_ATTEMPTS = 3
REQUEST_KEY = ["run_key", "row_index", "pass_no", "variant_rank", "provider"]
VARIANT_KEY = ["run_key", "row_index", "pass_no", "variant_rank"]
STATUS_OF = {"hit": "success", "error": "error", "pending": "pending"}


# ------------------------------------------------------------------ J4 / J5

def enrichment_targets(html_listings: DataFrame, limit: Column) -> DataFrame:
    """The first ``limit`` listings with a usable URL per response (detail pages to fetch).

    HTML listings keep only anchors with a resolved URL and are numbered from
    0 in page order, so the targets are simply those with ``pos < limit``.
    """
    return html_listings.filter(F.col("url").isNotNull() & (F.col("pos") < limit))


def enrich_listings(html_listings: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Detail-page fields over card fields, with text fallbacks; untitled rows dropped.

    ``html_listings`` must carry ``run_key`` and ``result_limit``. Only the
    first ``result_limit`` listings with a URL get page fields; a failed
    page counts as empty. After dropping untitled rows the first
    ``result_limit`` per response are kept, with their original ``pos``.
    """
    page = enrichment.select("run_key", "url", *[F.col(c).alias("page_" + c) for c in (
        "title", "company", "location", "salary", "description", "posted_date", "job_type", "minimum_qualifications")])
    tgt = F.col("url").isNotNull() & (F.col("pos") < F.col("result_limit"))
    joined = html_listings.join(page, ["run_key", "url"], "left")

    def pg(c: str) -> Column:
        return F.when(tgt, clean(F.col("page_" + c)))

    company_as_title = F.when(~is_generic_title(F.col("company")), clean(F.col("company")))
    title = F.coalesce(pg("title"), clean(F.col("title")), company_as_title)
    description = clean(repair_text(pg("description")))
    url = F.col("url")
    fields = joined.select(
        "*",
        repair_text(title).alias("e_title"),
        description.alias("e_description"),
    )
    t, d = F.col("e_title"), F.col("e_description")
    enriched = fields.select(
        "response_id", "run_key", "pos", "result_limit",
        t.alias("title"),
        repair_text(F.coalesce(pg("company"), clean(F.col("company")), F.lit("N/A"))).alias("company"),
        repair_text(F.coalesce(pg("location"), clean(F.col("location")), F.lit("N/A"))).alias("location"),
        repair_text(F.coalesce(pg("minimum_qualifications"), minimum_qualifications(d))).alias("minimum_qualifications"),
        url.alias("url"),
        F.coalesce(pg("job_type"), F.col("job_type"), job_type_from_url(url), classify_job_type(d),
                   classify_job_type(t), classify_job_type(url)).alias("job_type"),
        F.coalesce(pg("posted_date"), clean(repair_text(F.col("posted_date"))), posted_date(d), posted_date(t),
                   posted_date(url)).alias("posted_date"),
        F.coalesce(pg("salary"), salary(d), salary(t), salary(url)).alias("salary"),
        d.alias("description"),
    ).filter(F.col("title").isNotNull())
    w = Window.partitionBy("response_id").orderBy("pos")
    return enriched.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.col("result_limit")).drop("_rank")


# ------------------------------------------------------------------ J1

def classify_attempts(responses: DataFrame, listing_counts: DataFrame) -> DataFrame:
    """Each landed attempt as hit, empty, error or retry, with its error text."""
    counts = listing_counts.select("response_id", F.col("listings").alias("_n"))
    status = F.col("http_status")
    n = F.coalesce(F.col("_n"), F.lit(0))
    # Only the JSON provider reports errors in the body; HTML envelopes aren't parsed for them.
    body_err = F.when(F.col("provider") == "json", body_error(F.col("body")))
    html_outcome = F.when(status == 200, F.when(n > 0, "hit").otherwise("empty")).otherwise("retry")
    # Project the attempt down to small columns before the de-duplication shuffle.
    small = responses.select(
        *REQUEST_KEY, "provider_rank", "attempt_no", "response_id", "received_at", "http_status",
        F.when(status == 200, body_err).alias("_err"), F.length(body_err).alias("_err_len"), body_err.alias("_body_err"),
        "error",
    ).dropDuplicates(["response_id"])
    r = small.join(counts, "response_id", "left")
    err = F.col("_err")
    json_outcome = (
        F.when(status == 200, F.when(err.isNotNull(), F.when(is_no_result_error(err), "empty").otherwise("error"))
               .when(n > 0, "hit").otherwise("empty"))
        .when((status >= 400) & (status < 500), "error")
        .otherwise("retry")
    )
    message = F.coalesce(F.when(F.col("_err_len") > 0, F.col("_body_err")), F.col("error"))
    return r.select(
        *REQUEST_KEY, "provider_rank", "attempt_no", "response_id", "received_at",
        F.when(F.col("provider") == "json", json_outcome).otherwise(html_outcome).alias("attempt_outcome"),
        message.alias("attempt_message"),
    )


def request_outcomes(responses: DataFrame, listing_counts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One outcome per request: the first decisive attempt, else error after all retries, else pending."""
    return reduce_attempts(classify_attempts(responses, listing_counts), max_attempts)


def reduce_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``request_outcomes`` of attempts that ``classify_attempts`` has judged."""
    a = attempts.filter(F.col("attempt_no") <= max_attempts)
    decisive = F.col("attempt_outcome") != "retry"
    agg = a.groupBy(*REQUEST_KEY).agg(
        F.min("provider_rank").alias("provider_rank"),
        F.min(F.when(decisive, F.struct("attempt_no", "attempt_outcome", "response_id", "attempt_message", "received_at"))).alias("d"),
        F.max(F.when(~decisive, F.struct("attempt_no", "response_id", "attempt_message", "received_at"))).alias("last_retry"),
        F.count_if(~decisive).alias("retries"),
    )
    exhausted = F.col("d").isNull() & (F.col("retries") >= max_attempts)
    outcome = F.when(F.col("d").isNotNull(), F.col("d.attempt_outcome")).when(exhausted, "error").otherwise("pending")
    return agg.select(
        *REQUEST_KEY, "provider_rank", outcome.alias("outcome"),
        F.when(F.col("d").isNotNull(), F.col("d.attempt_no")).when(exhausted, F.lit(max_attempts))
        .otherwise(F.col("retries")).cast("int").alias("attempts"),
        F.when(F.col("d").isNotNull(), F.col("d.response_id")).when(exhausted, F.col("last_retry.response_id")).alias("response_id"),
        F.when(outcome == "error", F.coalesce(F.col("d.attempt_message"), F.col("last_retry.attempt_message"))).alias("message"),
        F.when(F.col("d").isNotNull(), F.col("d.received_at")).when(exhausted, F.col("last_retry.received_at")).alias("received_at"),
    )


# ------------------------------------------------------------------ J2

def resolve_provider_fallback(outcomes: DataFrame, providers=PROVIDERS) -> DataFrame:
    """Per variant: the first provider (by rank) that did not fail decides, even when empty.

    A provider with no landed attempt is pending. If every provider failed,
    the variant failed and their messages are joined with ' | '.
    """
    item = F.struct("provider_rank", "provider", "outcome", "response_id", "message", "received_at")
    per_variant = outcomes.groupBy(*VARIANT_KEY).agg(F.collect_list(item).alias("landed"))
    placeholder = {r: F.struct(F.lit(r).alias("provider_rank"), F.lit(n).alias("provider"), F.lit("pending").alias("outcome"),
                               F.lit(None).cast("bigint").alias("response_id"), F.lit(None).cast("string").alias("message"),
                               F.lit(None).cast("timestamp").alias("received_at"))
                   for n, r in providers}
    def rank_is(rank: int):
        return lambda x: x["provider_rank"] == rank

    full = F.array(*[
        F.coalesce(F.get(F.filter(F.col("landed"), rank_is(r)), 0), placeholder[r])
        for _, r in sorted(providers, key=lambda p: p[1])
    ])
    chosen = F.get(F.filter(F.col("full"), lambda x: x["outcome"] != "error"), 0)
    last = F.element_at(F.col("full"), -1)
    return per_variant.select(*VARIANT_KEY, full.alias("full")).select(
        *VARIANT_KEY,
        F.coalesce(chosen["outcome"], F.lit("error")).alias("outcome"),
        F.when(chosen["outcome"].isin("hit", "empty"), chosen["provider"]).alias("provider"),
        F.when(chosen["outcome"].isin("hit", "empty"), chosen["response_id"]).alias("response_id"),
        F.when(chosen.isNull(), F.array_join(F.transform(F.col("full"), lambda x: x["message"]), " | ")).alias("message"),
        F.when(chosen.isNull(), last["response_id"]).otherwise(chosen["response_id"]).alias("deciding_response_id"),
        F.when(chosen.isNull(), last["received_at"]).otherwise(chosen["received_at"]).alias("deciding_received_at"),
    )


# ------------------------------------------------------------------ J3

def store_passes(run_stores: DataFrame, responses: DataFrame) -> DataFrame:
    """(run, store, pass) to decide: pass 1 of every store, plus every pass with landed responses."""
    first = run_stores.select("run_key", "store_idx", F.lit(1).alias("pass_no"))
    landed = responses.select("run_key", F.col("row_index").alias("store_idx"), "pass_no").distinct()
    landed = landed.join(run_stores.select("run_key", "store_idx"), ["run_key", "store_idx"], "left_semi")
    return first.unionByName(landed).distinct()


def first_hit_per_store(run_stores: DataFrame, variant_outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per store and pass: walk variants by rank and stop at the first hit, error or pending.

    ``run_stores`` carries ``variants`` (the ranked search strings) and
    ``base_query``. Missing variant outcomes are pending.
    """
    vo = variant_outcomes.select(
        "run_key", F.col("row_index").alias("store_idx"), "pass_no",
        F.struct("variant_rank", "outcome", "response_id", "message", "deciding_response_id",
                 "deciding_received_at").alias("o"),
    ).groupBy("run_key", "store_idx", "pass_no").agg(F.collect_list("o").alias("outs"))
    base = store_passes(run_stores, responses).join(
        run_stores.select("run_key", "store_idx", "variants", "base_query"), ["run_key", "store_idx"]
    ).join(vo, ["run_key", "store_idx", "pass_no"], "left")
    outs = F.coalesce(F.col("outs"), F.array())

    def variant_state(q, i):
        o = F.get(F.filter(outs, lambda x: x["variant_rank"] == i), 0)
        return F.struct(q.alias("query"), F.coalesce(o["outcome"], F.lit("pending")).alias("outcome"),
                        o["response_id"].alias("response_id"), o["message"].alias("message"),
                        o["deciding_response_id"].alias("deciding_response_id"),
                        o["deciding_received_at"].alias("deciding_received_at"))

    walked = base.select(
        "run_key", "store_idx", "pass_no", "variants", "base_query",
        F.transform(F.col("variants"), variant_state).alias("walk"),
    ).withColumn("stop", F.array_position(F.transform(F.col("walk"), lambda v: v["outcome"] != "empty"), True).cast("int"))
    stop = F.col("stop")
    at_stop = F.when(stop > 0, F.element_at(F.col("walk"), F.greatest(stop, F.lit(1))))
    last = F.element_at(F.col("walk"), -1)
    status = F.when(stop == 0, "no_result").otherwise(
        F.when(at_stop["outcome"] == "hit", "success").otherwise(at_stop["outcome"]))
    attempted = F.when(stop == 0, F.col("variants")).otherwise(F.slice(F.col("variants"), 1, F.greatest(stop, F.lit(1))))
    decider = F.when(stop == 0, last).otherwise(at_stop)
    return walked.select(
        "run_key", "store_idx", F.col("pass_no").cast("int").alias("pass_no"), status.alias("status"),
        F.when(status == "success", at_stop["query"])
        .when(status == "no_result", F.get(F.col("variants"), 0))
        .when(status == "error", F.col("base_query")).alias("query_string"),
        attempted.alias("attempted_queries"),
        F.when(status == "success", at_stop["query"]).alias("matched_query"),
        F.size(attempted).cast("int").alias("attempts"),
        F.when(status == "success", at_stop["response_id"]).when(status != "pending", decider["deciding_response_id"]).alias("response_id"),
        F.when(status == "error", at_stop["message"]).alias("error"),
        F.when(status != "pending", decider["deciding_received_at"]).alias("decided_at"),
        F.when(stop > 0, stop - 1).otherwise(F.size(F.col("variants")) - 1).cast("int").alias("stop_rank"),
    )


# ------------------------------------------------------------------ R8

def latest_pass_outcomes(pass_outcomes: DataFrame, max_passes: Column | int = 2) -> DataFrame:
    """One final outcome per store: the first non-error pass, else the last decided pass.

    ``pass_outcomes`` needs ``max_passes`` per row (the run's setting) unless
    a constant is given. Attempts add up over the passes up to the final one.
    """
    mp = max_passes if isinstance(max_passes, Column) else F.lit(max_passes)
    decided = pass_outcomes.filter((F.col("status") != "pending") & (F.col("pass_no") <= mp))
    item = F.struct("pass_no", "status", "query_string", "attempts", "response_id", "error", "matched_query",
                    "attempted_queries", "decided_at")
    per_store = decided.groupBy("run_key", "store_idx").agg(F.sort_array(F.collect_list(item)).alias("p"))
    final = F.coalesce(F.get(F.filter(F.col("p"), lambda x: x["status"] != "error"), 0), F.element_at(F.col("p"), -1))
    chosen = per_store.select("run_key", "store_idx", "p", final.alias("f"))
    total = F.aggregate(F.filter(F.col("p"), lambda x: x["pass_no"] <= F.col("f")["pass_no"]), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x["attempts"])
    return chosen.select(
        "run_key", "store_idx", F.col("f.pass_no").alias("final_pass"), F.col("f.status").alias("status"),
        F.col("f.query_string").alias("query_string"), total.alias("total_attempts"),
        F.col("f.response_id").alias("response_id"), F.col("f.error").alias("error"),
        F.col("f.matched_query").alias("matched_query"), F.col("f.decided_at").alias("decided_at"),
    )
