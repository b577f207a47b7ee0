"""Raw listings extracted from landed search responses.

JSON responses carry ``jobs_results``, whose elements are parsed one by one with
``from_json`` against a fixed schema: a cut-off body simply yields no rows, and an
element that isn't a listing costs only itself. HTML
responses wrap a rendered search page in ``results[0].content``; the page
goes through the Arrow HTML pass once, which returns its anchors as an array
so that link filtering, URL resolution and per-page de-duplication run as
array expressions on the same row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from storepulse.functions.encoding import repair_text
from storepulse.functions.extractors import minimum_qualifications, posted_date
from storepulse.functions.job_types import classify_job_type
from storepulse.functions.text import clean, let, strip
from storepulse.functions.titles import clean_title
from storepulse.functions.urls import is_job_link, resolve_listing_url
from storepulse.operators import html_parse

DEFAULT_JSON_LIMIT = 20
# Body-error phrases of the JSON provider that mean "no results" rather than failure.
NO_RESULT_PHRASES = ("no results", "hasn't returned any results")
# Leading apply labels ("direct apply:", "apply:") in an anchor's title attribute.
APPLY_PREFIX_PATTERN = r"^(?:直接応募|応募)\s*[:：]\s*"

_JOB_FIELDS = ("title", "job_title", "company_name", "company", "location", "job_location",
               "description", "snippet", "posted_at", "link")
JOB_SCHEMA = (
    ", ".join(f"{f} string" for f in _JOB_FIELDS)
    + ", detected_extensions struct<posted_at:string>"
    + ", related_links array<struct<link:string>>"
    + ", apply_options array<struct<link:string>>"
)
SEARCH_PAGE_SPARK_SCHEMA = from_arrow_schema(html_parse.SEARCH_PAGE_SCHEMA)


def body_keys(body: Column) -> Column:
    """Top-level keys of a JSON object body; NULL when the body is not a JSON object."""
    return F.json_object_keys(body)


def body_is_json(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def body_error(body: Column) -> Column:
    """The 'error' value of a JSON object body, or NULL."""
    return F.when(F.array_contains(body_keys(body), "error"), F.coalesce(F.get_json_object(body, "$.error"), F.lit("")))


def is_no_result_error(message: Column) -> Column:
    low = F.lower(message)
    cond = F.lit(False)
    for phrase in NO_RESULT_PHRASES:
        cond = cond | low.contains(phrase)
    return cond


def ok_responses(responses: DataFrame, provider: str) -> DataFrame:
    return responses.filter((F.col("provider") == provider) & (F.col("http_status") == 200))


def json_listing_array(body: Column) -> Column:
    """The elements of ``jobs_results`` in a JSON body without an error, each as text, else NULL."""
    keys = body_keys(body)
    usable = F.array_contains(keys, "jobs_results") & ~F.array_contains(keys, "error")
    return F.when(usable, F.from_json(F.get_json_object(body, "$.jobs_results"), "array<string>"))


def listings_from_json(responses: DataFrame, limit: int | Column = DEFAULT_JSON_LIMIT,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """First ``limit`` entries of ``jobs_results`` per JSON response, one field per alias pair."""
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    jobs = ok_responses(responses, "json").select(
        "response_id", *keep, F.posexplode(F.slice(json_listing_array(F.col("body")), F.lit(1), lim)).alias("pos", "text")
    )
    jobs = jobs.filter(F.col("text").startswith("{")).dropDuplicates(["response_id", "pos"])
    jobs = jobs.select("response_id", *keep, "pos", F.from_json("text", JOB_SCHEMA).alias("j"))
    j = F.col("j")
    url = F.coalesce(
        clean(F.get(j["related_links"], 0)["link"]), clean(j["link"]), clean(F.get(j["apply_options"], 0)["link"])
    )
    return jobs.select(
        "response_id", *keep, F.col("pos").cast("int").alias("pos"),
        F.coalesce(clean(j["title"]), clean(j["job_title"])).alias("title"),
        F.coalesce(clean(j["company_name"]), clean(j["company"])).alias("company"),
        F.coalesce(clean(j["location"]), clean(j["job_location"])).alias("location"),
        F.coalesce(clean(j["description"]), clean(j["snippet"])).alias("description"),
        F.coalesce(clean(j["detected_extensions"]["posted_at"]), clean(j["posted_at"])).alias("posted_date"),
        url.alias("url"),
    )


def search_page_content(body: Column) -> Column:
    return F.get_json_object(body, "$.results[0].content")


def parsed_search_pages(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per successful HTML response with its anchors (Arrow HTML pass).

    The page content and the ``keep`` columns enter the pass; the content is
    dropped there and the rest rides along, so no join follows.
    """
    pages = ok_responses(responses, "html").select(
        "response_id", search_page_content(F.col("body")).alias("content"), *keep)
    out = StructType(SEARCH_PAGE_SPARK_SCHEMA.fields + [pages.schema[c] for c in keep])
    return pages.mapInArrow(html_parse.map_search_pages, out)


def anchors(responses: DataFrame) -> DataFrame:
    """Every anchor of every HTML search page with its resolved URL and job-link flag."""
    exploded = parsed_search_pages(responses).select("response_id", F.explode("anchors").alias("a")).select(
        "response_id", F.col("a.anchor_pos").alias("pos"), "a").dropDuplicates(["response_id", "pos"])
    return exploded.select(
        "response_id", "pos", F.col("a.href").alias("href"),
        resolve_listing_url(F.col("a.href_unescaped")).alias("url"),
        is_job_link(F.col("a.href")).alias("is_job_link"),
    )


def _card_title(a: Column) -> Column:
    return F.coalesce(
        clean_title(repair_text(a["card_title"]), "card"),
        clean_title(repair_text(a["anchor_text"]), "card"),
    )


def html_listing_array(anchor_array: Column) -> Column:
    """Kept job anchors of one page: qualifying links with a URL, first per URL."""
    resolved = F.transform(anchor_array, lambda a: a.withField("url", resolve_listing_url(a["href_unescaped"])))
    jobs = F.filter(resolved, lambda a: is_job_link(a["href"]) & a["url"].isNotNull())

    def first_per_url(kept: Column) -> Column:
        urls = F.array_distinct(F.transform(kept, lambda a: a["url"]))
        return F.transform(urls, lambda u: F.get(F.filter(kept, lambda a: a["url"] == u), 0))
    return let(jobs, first_per_url)


def listings_from_html(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct job link of each HTML search page, in page order.

    ``card_text`` is kept for the later job-type and date rules.
    """
    extra = tuple(dict.fromkeys(("location",) + tuple(keep)))
    pages = parsed_search_pages(responses, extra)
    exploded = pages.select(
        "response_id", *extra, F.posexplode(html_listing_array(F.col("anchors"))).alias("pos", "a")
    ).dropDuplicates(["response_id", "pos"])
    a = F.col("a")
    company = clean(F.regexp_replace(strip(a["title_attr"]), APPLY_PREFIX_PATTERN, ""))
    return exploded.select(
        "response_id", *keep, F.col("pos").cast("int").alias("pos"), a["url"].alias("url"),
        _card_title(a).alias("title"), company.alias("company"),
        posted_date(a["card_text"]).alias("posted_date"),
        clean(F.col("location")).alias("location"), a["card_text"].alias("card_text"),
    )


def extract_search_listings(responses: DataFrame, json_limit: int | Column = DEFAULT_JSON_LIMIT,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw listings of both providers in one table, before detail-page enrichment."""
    js = listings_from_json(responses, json_limit, keep).select(
        "response_id", *keep, "pos", F.lit("json").alias("provider"), "title", "company", "location", "url",
        "posted_date", F.lit(None).cast("string").alias("job_type"),
        minimum_qualifications(F.col("description")).alias("minimum_qualifications"),
        "description", F.lit(None).cast("string").alias("card_text"),
    )
    ht = listings_from_html(responses, keep).select(
        "response_id", *keep, "pos", F.lit("html").alias("provider"), "title", "company", "location", "url",
        "posted_date", classify_job_type(F.col("card_text")).alias("job_type"),
        F.lit(None).cast("string").alias("minimum_qualifications"),
        F.lit(None).cast("string").alias("description"), "card_text",
    )
    return js.unionByName(ht)
