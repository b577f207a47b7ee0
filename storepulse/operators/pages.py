"""Detail-page enrichment.

Every fetched page is parsed once (Arrow HTML pass) into a flat row holding
its metadata, visible text and the JSON objects of its scripts. The layers
below are column expressions over that row:

* JSON-LD: the fullest schema.org JobPosting node of the page;
* app state: embedded application JSON objects of job boards, best-scored
  first, merged field by field until six fields are known;
* scripts: the surest employment type that any script names;
* metadata: Open Graph or ``<title>`` title, description and body text.

``enrich_detail_pages`` merges them per field and keeps one row per
(run, URL): the latest successful fetch, which is found before any page is
parsed, so a hot URL fetched thousands of times is parsed about once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from storepulse.functions.encoding import repair_text
from storepulse.functions.extractors import minimum_qualifications, posted_date
from storepulse.functions.job_types import classify_job_type
from storepulse.functions.media import MEDIA_RULES, media_from_url
from storepulse.functions.text import clean, collapse_spaces, let, strip
from storepulse.functions.titles import GENERIC_TITLES, is_generic_title
from storepulse.operators import html_parse
from storepulse.session import materialize

PAGE_SPARK_SCHEMA = from_arrow_schema(html_parse.PAGE_SCHEMA)
ENRICHMENT_FIELDS = ("title", "company", "location", "salary", "description", "posted_date",
                     "job_type", "minimum_qualifications")
POSTING_FIELDS = ("title", "company", "location", "salary", "employment_type", "date_posted")
# At most this many app-state objects are merged, stopping once this many fields are known.
APP_STATE_TOP = 12
APP_STATE_ENOUGH = 6
# The filter of fetches to parse: bits for each, and its largest size. Beyond that, more superseded
# fetches are parsed, and dropped afterwards.
FILTER_BITS, LARGEST_FILTER = 16, 1 << 26
# Longest body text that is published; rules search the whole text.
SHOWN_TEXT = 12_000

# Fields of a schema.org JobPosting that hold text, a list or a nested object.
POSTING_SHAPE = ("title string, name string, hiringOrganization string, jobLocation string, baseSalary string, "
                 "employmentType string, datePosted string, description string")
# Names under which job boards keep each field in their pages' application state.
APP_STATE_NAMES = {
    "title": ("jobTitle", "displayTitle"),
    "company": ("companyName", "employerName", "company"),
    "location": ("formattedLocation", "jobLocation", "location"),
    "salary": ("salaryText", "baseSalary", "salary"),
    "description": ("jobDescription", "description"),
    "posted_date": ("datePosted", "postedDate"),
    "employment_type": ("employmentType", "jobTypes", "jobType"),
}

# Separators before a trailing board or site name in a page title.
_TITLE_SUFFIX = r"^(?:(.*)\s)?(?:\||-|｜)\s+(.+)$"
_BOARD_NAMES = tuple(sorted(set(GENERIC_TITLES) | {name.lower() for _, name in MEDIA_RULES}))
_SITE_LIKE = r"^[a-z0-9][-a-z0-9.]*\.[a-z]{2,}$"


def parsed_pages(detail_pages: DataFrame) -> DataFrame:
    """One parsed row per fetch that returned HTML (Arrow HTML pass).

    The page is parsed where it was read; run, URL and fetch time ride along
    through the Arrow pass, so no join or shuffle follows it.
    """
    pages = detail_pages.filter(F.col("html").isNotNull()).select("fetch_id", "html", "run_key", "url", "fetched_at")
    return pages.mapInArrow(html_parse.map_detail_pages, _parsed_schema(pages))


def _parsed_schema(pages: DataFrame) -> StructType:
    return StructType(PAGE_SPARK_SCHEMA.fields + [pages.schema[c] for c in ("run_key", "url", "fetched_at")])


def _richness(node: Column, fields) -> Column:
    return sum((F.when(clean(node[f]).isNotNull(), 1).otherwise(0) for f in fields), F.lit(0))


def _is_object(value: Column) -> Column:
    return value.startswith("{")


def json_part(value: Column, *names: str) -> Column:
    """First non-empty member of a JSON object's text."""
    return F.coalesce(*(clean(F.get_json_object(value, f"$.{name}")) for name in names))


def json_items(value: Column) -> Column:
    """Elements of a JSON list's text; any other value is its own only element."""
    return F.coalesce(F.when(value.startswith("["), F.from_json(value, "array<string>")), F.array(value))


def _first_usable(value: Column, as_text) -> Column:
    return F.get(F.filter(F.transform(json_items(value), as_text), lambda text: text.isNotNull()), 0)


def company_text(value: Column) -> Column:
    """An organisation's name, whether it is given as text, object or list."""
    return _first_usable(value, lambda v: F.when(_is_object(v), json_part(v, "name", "legalName")).otherwise(clean(v)))


def location_text(value: Column) -> Column:
    """The parts of a place's address, else the place's name."""
    def one(place: Column) -> Column:
        def joined(address: Column) -> Column:
            country = F.get_json_object(address, "$.addressCountry")
            parts = [json_part(address, name) for name in ("streetAddress", "addressLocality", "addressRegion", "postalCode")]
            return clean(F.concat_ws(", ", *parts, F.when(_is_object(country), json_part(country, "name")).otherwise(clean(country))))
        address = F.coalesce(F.get_json_object(place, "$.address"), place)
        text = F.when(_is_object(address), joined(address)).otherwise(clean(address))
        return F.when(_is_object(place), F.coalesce(text, json_part(place, "name"))).otherwise(clean(place))
    return _first_usable(value, one)


def salary_text(value: Column) -> Column:
    """A monetary amount as currency and value, or range where its ends differ."""
    def one(amount: Column) -> Column:
        inner = F.get_json_object(amount, "$.value")
        figures = F.when(_is_object(inner), inner).otherwise(amount)
        low, high = json_part(figures, "minValue"), json_part(figures, "maxValue")
        number = F.when(low != high, F.concat_ws(" - ", low, high)).otherwise(F.coalesce(json_part(figures, "value"), low, high))
        currency = F.coalesce(json_part(figures, "currency"), json_part(amount, "currency"), F.lit("JPY"))
        return F.when(_is_object(amount), F.concat(currency, F.lit(" "), number)).otherwise(clean(amount))
    return _first_usable(value, one)


def _posting(text: Column) -> Column:
    """Output fields of one JobPosting node."""
    return let(F.from_json(text, POSTING_SHAPE), lambda node: F.struct(
        F.coalesce(clean(node["title"]), clean(node["name"])).alias("title"), company_text(node["hiringOrganization"]).alias("company"),
        location_text(node["jobLocation"]).alias("location"), salary_text(node["baseSalary"]).alias("salary"),
        clean(F.array_join(json_items(node["employmentType"]), ", ")).alias("employment_type"), clean(node["datePosted"]).alias("date_posted"),
        node["description"].alias("description"), text.alias("json")))


def fullest_posting(postings: Column) -> Column:
    """The JobPosting node with most non-empty fields, the earliest on ties."""
    def first_best(nodes: Column) -> Column:
        most = F.array_max(F.transform(nodes, lambda n: _richness(n, POSTING_FIELDS)))
        return F.get(F.filter(nodes, lambda n: _richness(n, POSTING_FIELDS) == most), 0)
    return let(F.transform(postings, _posting), first_best)


def postings_from_jsonld(pages: DataFrame) -> DataFrame:
    """Fullest JobPosting per fetch, for fetches whose JSON-LD has one."""
    best = pages.filter(F.size("postings") > 0).select("fetch_id", "url", fullest_posting(F.col("postings")).alias("n"))
    return best.select("fetch_id", "url", *[F.col("n")[f].alias(f) for f in POSTING_FIELDS])


def _layer(fields: dict[str, Column]) -> Column:
    """Enrichment fields of one source of page data."""
    description = tag_free(repair_text(fields["description"]))
    return F.struct(*(repair_text(fields[f]).alias(f) for f in ("title", "company", "location", "salary")), description.alias("description"),
                    fields["posted_date"].alias("posted_date"), classify_job_type(fields["employment_type"]).alias("job_type"),
                    minimum_qualifications(description).alias("minimum_qualifications"))


def _jsonld_layer(postings: Column) -> Column:
    return let(fullest_posting(postings), lambda n: F.when(n.isNotNull(), _layer(
        {f: n[f] for f in ("title", "company", "location", "salary", "description", "employment_type")} | {"posted_date": n["date_posted"]})))


def _empty_layer() -> Column:
    return F.struct(*[F.lit(None).cast("string").alias(f) for f in ENRICHMENT_FIELDS])


def _state_object(text: Column) -> Column:
    """Job fields of one application-state object, each from the first name that has it."""
    shape = ", ".join(f"{name} string" for names in APP_STATE_NAMES.values() for name in names)
    readers = {"company": company_text, "location": location_text, "salary": salary_text,
               "employment_type": lambda v: clean(F.array_join(json_items(v), ", "))}
    return let(F.from_json(text, shape), lambda o: F.struct(*(
        F.coalesce(*(readers.get(field, clean)(o[name]) for name in names)).alias(field) for field, names in APP_STATE_NAMES.items())))


def app_state_layer(objects: Column) -> Column:
    """Merge the page's best application-state objects field by field.

    An object scores one point for each job field it has and one more for a title;
    two points make a candidate. The twelve best are merged in order of score until
    six fields are known.
    """
    def merged(found: Column) -> Column:
        score = lambda o: _richness(o, APP_STATE_NAMES) + _richness(o, ("title",))
        scored = F.filter(F.transform(found, lambda o, i: F.struct((-score(o)).alias("rank"), i.alias("place"), o.alias("o"))), lambda c: c["rank"] <= -2)
        best = F.slice(F.array_sort(scored), 1, APP_STATE_TOP)

        def add(known: Column, candidate: Column) -> Column:
            more = F.struct(*(F.coalesce(known[f], candidate["o"][f]).alias(f) for f in APP_STATE_NAMES))
            return F.when(_richness(known, APP_STATE_NAMES) >= APP_STATE_ENOUGH, known).otherwise(more)
        nothing = F.struct(*(F.lit(None).cast("string").alias(f) for f in APP_STATE_NAMES))
        return F.when(F.size(best) > 0, F.aggregate(best, nothing, add))
    return let(let(F.transform(objects, _state_object), merged),
               lambda o: F.when(o.isNotNull(), _layer({f: o[f] for f in APP_STATE_NAMES})))


def on_job_board(url: Column) -> Column:
    return media_from_url(url).isNotNull()


def postings_from_app_state(pages: DataFrame) -> DataFrame:
    """Merged job fields per fetch, for job-board pages whose application state has some."""
    rows = pages.filter((F.size("objects") > 0) & on_job_board(F.col("url"))).select("fetch_id", "url", app_state_layer(F.col("objects")).alias("a"))
    return rows.filter(F.col("a").isNotNull()).select("fetch_id", "url", *[F.col("a")[f].alias(f) for f in ENRICHMENT_FIELDS])


def script_job_type(texts: Column) -> Column:
    """First of the employment types that a page's scripts name which belongs to a known class."""
    return F.get(F.filter(F.transform(texts, classify_job_type), lambda kind: kind.isNotNull()), 0)


def job_type_from_scripts(pages: DataFrame) -> DataFrame:
    return pages.select("fetch_id", "url", script_job_type(F.col("job_types")).alias("job_type")).filter(F.col("job_type").isNotNull())


def page_title(has_og: Column, og_title: Column, head_title: Column) -> Column:
    """Open Graph title if present (empty means none), else ``<title>``; board suffix removed."""
    raw = F.when(has_og, clean(og_title)).otherwise(clean(head_title))
    head = strip(F.regexp_extract(raw, _TITLE_SUFFIX, 1))
    tail = F.lower(strip(F.regexp_extract(raw, _TITLE_SUFFIX, 2)))
    names_board = tail.isin(*_BOARD_NAMES) | tail.rlike(_SITE_LIKE)
    return clean(F.when(names_board, head).otherwise(raw))


def tag_free(col: Column) -> Column:
    return clean(collapse_spaces(F.regexp_replace(col, r"<[^>]*>", " ")))


def page_metadata(pages: DataFrame) -> DataFrame:
    """Per fetch: title without board suffix, tag-free description, visible body text."""
    return pages.select(
        "fetch_id", "url",
        page_title(F.col("has_og_title"), F.col("og_title"), F.col("head_title")).alias("title"),
        tag_free(F.col("og_description")).alias("description"),
        F.when(F.length("body_text") > SHOWN_TEXT, F.concat(F.substring("body_text", 1, SHOWN_TEXT), F.lit("…")))
        .otherwise(F.col("body_text")).alias("body_text"),
    )


def page_enrichment_row(pages: DataFrame) -> DataFrame:
    """Per fetch, the merged enrichment fields (first non-empty layer wins).

    Layers are computed in one projection and merged in the next, so each
    layer is evaluated once per page however many fields read it.
    """
    keys = ("fetch_id", "run_key", "url", "fetched_at")
    title = repair_text(page_title(F.col("has_og_title"), F.col("og_title"), F.col("head_title")))
    layers = pages.select(
        *keys,
        F.coalesce(_jsonld_layer(F.col("postings")), _empty_layer()).alias("ld"),
        F.coalesce(F.when(on_job_board(F.col("url")), app_state_layer(F.col("objects"))), _empty_layer()).alias("app"),
        title.alias("meta_title"),
        repair_text(F.col("body_text")).alias("body"),
        script_job_type(F.col("job_types")).alias("script_job_type"),
        tag_free(F.col("og_description")).alias("og_description"),
    )
    ld, app, body = F.col("ld"), F.col("app"), F.col("body")
    meta_title = F.col("meta_title")
    merged = layers.select(
        *keys,
        F.coalesce(ld["title"], app["title"], F.when(~is_generic_title(meta_title), meta_title)).alias("title"),
        F.coalesce(ld["company"], app["company"]).alias("company"),
        F.coalesce(ld["location"], app["location"]).alias("location"),
        F.coalesce(ld["salary"], app["salary"]).alias("salary"),
        F.coalesce(ld["description"], app["description"], F.col("og_description")).alias("description"),
        F.coalesce(ld["posted_date"], app["posted_date"], posted_date(body)).alias("posted_date"),
        F.coalesce(ld["job_type"], app["job_type"], F.col("script_job_type"), classify_job_type(body)).alias("job_type"),
        F.coalesce(ld["minimum_qualifications"], app["minimum_qualifications"]).alias("_mq"),
        "body",
    )
    return merged.select(
        *keys, "title", "company", "location", "salary", "description", "posted_date", "job_type",
        F.coalesce(F.col("_mq"), minimum_qualifications(F.col("description")),
                   minimum_qualifications(F.col("body"))).alias("minimum_qualifications"),
    )


def latest_fetches(detail_pages: DataFrame) -> DataFrame:
    """Per (run_key, url): the number of fetches and of successful ones, and the latest of those (``fetch_id``)."""
    found = F.col("html").isNotNull()
    return detail_pages.groupBy("run_key", "url").agg(
        F.count("*").alias("fetches"), F.count_if(found).alias("successful"),
        F.max(F.when(found, F.struct("fetched_at", "fetch_id"))).alias("latest")).select(
        "run_key", "url", "fetches", F.when(F.col("successful") > 0, F.col("successful")).alias("successful_fetches"), "latest.fetch_id")


def chosen_pages(detail_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Parsed pages of the ``fetches`` given by id, and of a few others.

    The HTML stays where it was read: each task drops most other fetches by a Bloom filter
    of bounded size before it parses anything.
    """
    wanted = fetches.where(F.col("fetch_id").isNotNull())
    bits = 32 * (1 + min(LARGEST_FILTER, FILTER_BITS * wanted.count()) // 32)
    place = F.pmod(F.xxhash64("fetch_id"), F.lit(bits)).alias("place")
    masks = wanted.select(place).groupBy(F.floor(F.col("place") / 32).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 32 AS INT)))").alias("mask")).toPandas()
    known = np.zeros(bits // 32, np.uint32)
    known[masks["word"]] = masks["mask"]
    shared = detail_pages.sparkSession.sparkContext.broadcast(known)
    rows = detail_pages.filter(F.col("html").isNotNull()).select("fetch_id", "html", "run_key", "url", "fetched_at", place)
    return rows.mapInArrow(partial(html_parse.map_chosen_pages, chosen=shared), _parsed_schema(rows))


def enrich_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """One enrichment row per (run_key, url): the latest successful fetch's fields.

    A URL whose every fetch failed keeps a row with empty fields, since a
    failed page counts as empty. Superseded fetches are hardly ever parsed, so a URL
    fetched very often (a chain's careers page) costs one page.
    """
    fetches = materialize(latest_fetches(detail_pages), "latest_fetches")
    enriched = page_enrichment_row(chosen_pages(detail_pages, fetches)).select("run_key", "url", "fetch_id", *ENRICHMENT_FIELDS)
    return fetches.join(enriched, ["run_key", "url", "fetch_id"], "left").select(
        "run_key", "url", "fetches", "successful_fetches", "fetch_id", *ENRICHMENT_FIELDS)
