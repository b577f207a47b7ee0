"""Search terms and requests derived from valid stores.

Each store gets a ranked list of distinct search strings (variants). Every
variant becomes one request per provider: the HTML provider (rank 0) and the
JSON provider (rank 1, its fallback). Requests are emitted as a table; the
fetching itself happens outside Spark and lands as ``search_responses``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.places import BRAND_ALIASES, brand_alias, cut, search_location
from storepulse.operators.roster import SPACE_CHARS, VALID_STORES_SQL, sql_trimmed
from storepulse.functions.text import clean, clean_not_nan, let, strip

# Default search suffixes ("job openings", "part-time job", then English), in order.
DEFAULT_SUFFIXES = ("求人", "アルバイト", "jobs", "hiring")
# The suffix forced to the front for Japanese-schema rosters and retries.
JOB_SUFFIX = "求人"
MAX_VARIANTS = 5
MAX_QUERY_CHARS = 150
# Providers in fallback order: (name, rank).
PROVIDERS = (("html", 0), ("json", 1))
# Search page of the HTML provider; the query is form-encoded into it.
SEARCH_URL_PREFIX = "https://www.google.co.jp/search?q="
SEARCH_URL_SUFFIX = "&ibp=htl;jobs&hl=ja&gl=jp"


# Reference statement of base_queries (default limit) in DuckDB SQL over store_roster.
BASE_QUERIES_SQL = f"""
SELECT store_idx,
       CASE WHEN length(q) > {MAX_QUERY_CHARS} THEN {sql_trimmed(f"substring(q, 1, {MAX_QUERY_CHARS})")} ELSE q END
         AS base_query
FROM (SELECT store_idx, {sql_trimmed("concat_ws(' ', store_name, city_ward_name)")} AS q FROM ({VALID_STORES_SQL}))
"""

# Reference statement of tag_brands in DuckDB SQL over store_roster.
TAG_BRANDS_SQL = f"""
SELECT store_idx,
       CASE {" ".join(f"WHEN contains(lower(store_name), '{token}') THEN '{alias}'" for token, alias in BRAND_ALIASES)}
       END AS brand_alias
FROM ({VALID_STORES_SQL})
"""


# Reference statement of expand_query_variants (default settings) in DuckDB SQL over store_roster.
# Prefix groups in order: Japanese names (or brand alias and Japanese city), name and city, name,
# then with a brand alias 'city alias' and 'alias city'; each crossed with every suffix, then the
# plain 'name city'; first occurrence of a string wins and the first five are kept.
_SQL_BRAND = "CASE " + " ".join(
    f"WHEN contains(lower(store_name), '{token}') THEN '{alias}'" for token, alias in BRAND_ALIASES) + " END"
_SQL_SUFFIXES = ", ".join(f"({i}, '{x}')" for i, x in enumerate(DEFAULT_SUFFIXES))
EXPAND_QUERY_VARIANTS_SQL = f"""
WITH st AS (
  SELECT store_idx, store_name AS s, city_ward_name AS c,
         CASE WHEN lower(store_name_jp) = 'nan' THEN NULL ELSE store_name_jp END AS jn,
         CASE WHEN lower(city_ward_name_jp) = 'nan' THEN NULL ELSE city_ward_name_jp END AS jc,
         {_SQL_BRAND} AS b
  FROM ({VALID_STORES_SQL})),
g AS (
  SELECT store_idx, 1 AS gi, CASE WHEN jn IS NOT NULL AND jc IS NOT NULL THEN jn || ' ' || jc
                                  WHEN b IS NOT NULL AND jc IS NOT NULL THEN b || ' ' || jc END AS p FROM st
  UNION ALL SELECT store_idx, 2, s || ' ' || c FROM st
  UNION ALL SELECT store_idx, 3, s FROM st
  UNION ALL SELECT store_idx, 4, CASE WHEN b IS NOT NULL THEN c || ' ' || b END FROM st
  UNION ALL SELECT store_idx, 5, CASE WHEN b IS NOT NULL THEN b || ' ' || c END FROM st),
sx AS (SELECT * FROM (VALUES {_SQL_SUFFIXES}) t(si, x)),
v AS (
  SELECT store_idx, gi * 10 + si AS o,
         CASE WHEN {MAX_QUERY_CHARS} - length(x) - 1 >= 1
              THEN {sql_trimmed(sql_trimmed(f"substring(p, 1, {MAX_QUERY_CHARS} - length(x) - 1)") + " || ' ' || x")}
              ELSE substring(x, 1, {MAX_QUERY_CHARS}) END AS q
  FROM g CROSS JOIN sx WHERE p IS NOT NULL
  UNION ALL
  SELECT store_idx, 100, {sql_trimmed(f"substring({sql_trimmed("s || ' ' || c")}, 1, {MAX_QUERY_CHARS})")} FROM st),
d AS (SELECT store_idx, q, min(o) AS o FROM v WHERE q IS NOT NULL GROUP BY store_idx, q)
SELECT store_idx, CAST(row_number() OVER (PARTITION BY store_idx ORDER BY o) - 1 AS INTEGER) AS variant_rank,
       q AS query
FROM d QUALIFY variant_rank < {MAX_VARIANTS}
"""


# Reference statement of normalize_locations in DuckDB SQL over store_roster.
_SQL_STRIPPED = "trim({}, '" + SPACE_CHARS + "')"
NORMALIZE_LOCATIONS_SQL = f"""
WITH w AS (SELECT store_idx, city_ward_name AS c,
                  regexp_matches(city_ward_name, '(?i)\\bward\\s*$') AS had
           FROM ({VALID_STORES_SQL})),
r AS (SELECT store_idx, had,
             CASE WHEN had THEN {_SQL_STRIPPED.format("regexp_replace(c, '(?i)\\s*,?\\s*ward\\s*$', '')")}
                  ELSE c END AS work
      FROM w),
m AS (SELECT store_idx, had, work,
             {sql_trimmed("regexp_extract(work, '(?i)^(.+?)\\s+city\\s+.+$', 1)")} AS metro
      FROM r)
SELECT store_idx,
       CASE WHEN metro IS NOT NULL THEN metro || ', Japan'
            WHEN had AND length(work) > 0 THEN work || ', Japan'
            ELSE work END AS search_location
FROM m
"""


def clamp_limit(char_limit: int) -> int:
    return min(MAX_QUERY_CHARS, max(1, int(char_limit)))


def base_query(store_name: Column, city: Column, char_limit: int = MAX_QUERY_CHARS) -> Column:
    """'{store} {city}' cut to the limit and trimmed."""
    lim = clamp_limit(char_limit)
    q = strip(F.concat_ws(" ", strip(store_name), strip(city)))
    return F.when(F.length(q) > lim, cut(q, lim)).otherwise(q)


def base_queries(stores: DataFrame, char_limit: int = MAX_QUERY_CHARS) -> DataFrame:
    return stores.select("store_idx", base_query(F.col("store_name"), F.col("city_ward_name"), char_limit).alias("base_query"))


def tag_brands(stores: DataFrame) -> DataFrame:
    return stores.select("store_idx", brand_alias(F.col("store_name")).alias("brand_alias"))


def normalize_locations(stores: DataFrame) -> DataFrame:
    return stores.select("store_idx", search_location(F.col("city_ward_name")).alias("search_location"))


def _with_suffix(prefix: Column, suffix: Column, lim: int) -> Column:
    """'{prefix} {suffix}' with the prefix cut so the whole suffix survives."""
    p, x = strip(prefix), strip(suffix)
    room = F.lit(lim) - F.length(x) - 1
    only_suffix = cut(x, lim)
    joined = cut(strip(F.concat(cut(p, F.greatest(room, F.lit(1))), F.lit(" "), x)), lim)
    return (
        F.when(F.length(x) == 0, F.when(F.length(p) > lim, cut(p, lim)).otherwise(p))
        .when((F.length(p) == 0) | (room <= 0), only_suffix)
        .otherwise(joined)
    )


def suffix_list(force_job_suffix: Column, suffixes=DEFAULT_SUFFIXES) -> Column:
    """The suffixes, with the job suffix put first when forced and not already present."""
    base = F.array(*[F.lit(s) for s in suffixes])
    if JOB_SUFFIX.lower() in {s.lower() for s in suffixes}:
        return base
    return F.when(force_job_suffix, F.concat(F.array(F.lit(JOB_SUFFIX)), base)).otherwise(base)


def query_variant_array(stores: DataFrame, char_limit: int = MAX_QUERY_CHARS,
                        max_variants: int = MAX_VARIANTS, suffixes=DEFAULT_SUFFIXES,
                        use_jp_names: bool = True, force_job_suffix: Column | None = None) -> Column:
    """Ranked distinct search strings of a store as an array column.

    Groups, each crossed with every suffix: the Japanese names (or brand alias
    and Japanese city), store and city, store alone, city and brand, brand and
    city; finally store and city with no suffix. Repeats are dropped keeping
    the first, and the first ``max_variants`` are kept.
    """
    lim = clamp_limit(char_limit)
    if use_jp_names:
        jn, jc = clean_not_nan(F.col("store_name_jp")), clean_not_nan(F.col("city_ward_name_jp"))
    else:
        jn = jc = F.lit(None).cast("string")
    forced = force_job_suffix if force_job_suffix is not None else F.lit(False)
    parts = F.struct(
        strip(F.col("store_name")).alias("s"), strip(F.col("city_ward_name")).alias("c"),
        brand_alias(F.col("store_name")).alias("b"), jn.alias("jn"), jc.alias("jc"),
        suffix_list(forced, suffixes).alias("sfx"),
    )

    def build(v: Column) -> Column:
        s, c, b, jn, jc = v["s"], v["c"], v["b"], v["jn"], v["jc"]
        group1 = (
            F.when(jn.isNotNull() & jc.isNotNull(), strip(F.concat_ws(" ", jn, jc)))
            .when(b.isNotNull() & jc.isNotNull(), strip(F.concat_ws(" ", b, jc)))
        )
        s_c = strip(F.concat_ws(" ", s, c))
        prefixes = F.array(
            group1, s_c, s,
            F.when(b.isNotNull(), strip(F.concat_ws(" ", c, b))),
            F.when(b.isNotNull(), strip(F.concat_ws(" ", b, c))),
        )
        crossed = F.flatten(F.transform(
            F.filter(prefixes, lambda p: p.isNotNull()),
            lambda p: F.transform(v["sfx"], lambda x: _with_suffix(p, x, lim)),
        ))
        base_only = F.when(F.length(s_c) > lim, cut(s_c, lim)).otherwise(s_c)
        candidates = F.concat(crossed, F.array(base_only))
        distinct = F.array_distinct(F.filter(F.transform(candidates, lambda q: strip(q)),
                                             lambda q: q.isNotNull() & (F.length(q) > 0)))
        return F.slice(distinct, 1, max_variants)

    return let(parts, build)


def expand_query_variants(stores: DataFrame, char_limit: int = MAX_QUERY_CHARS,
                          max_variants: int = MAX_VARIANTS, **kwargs) -> DataFrame:
    """One row per (store, variant_rank) with the search string."""
    arr = query_variant_array(stores, char_limit, max_variants, **kwargs)
    return stores.select("store_idx", F.posexplode(arr).alias("variant_rank", "query")).withColumn(
        "variant_rank", F.col("variant_rank").cast("int"))


def form_encode(col: Column) -> Column:
    """Form-encode a query: space as '+', '~' kept, '*' escaped."""
    enc = F.url_encode(col)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def search_url(query: Column) -> Column:
    return F.concat(F.lit(SEARCH_URL_PREFIX), form_encode(query), F.lit(SEARCH_URL_SUFFIX))


def run_search_requests(run_stores: DataFrame, char_limit: int = MAX_QUERY_CHARS,
                        max_variants: int = MAX_VARIANTS) -> DataFrame:
    """Requests of stores already attached to their run (see ``roster.stores_of_runs``).

    One row per (store, variant, provider). When a run asks for one page of one
    listing, only the first variant is searched.
    """
    arr = query_variant_array(run_stores, char_limit, max_variants, force_job_suffix=F.col("force_job_suffix"))
    single = (F.col("pages") == 1) & (F.col("limit_per_query") == 1)
    arr = F.when(single, F.slice(arr, 1, 1)).otherwise(arr)
    providers = F.array(*[F.struct(F.lit(n).alias("provider"), F.lit(r).alias("provider_rank")) for n, r in PROVIDERS])
    variants = run_stores.select(
        "run_key", "store_idx", "city_ward_name", "pages", "limit_per_query",
        F.posexplode(arr).alias("variant_rank", "query"),
    )
    with_provider = variants.select("*", F.explode(providers).alias("p")).select(
        "run_key", "store_idx", F.col("variant_rank").cast("int").alias("variant_rank"),
        "p.provider", "p.provider_rank", "query", "city_ward_name",
        (F.col("pages") * F.col("limit_per_query")).cast("int").alias("result_limit"),
    )
    is_html = F.col("provider") == "html"
    return with_provider.select(
        *REQUEST_COLUMNS[:6],
        F.when(is_html, clean(F.col("city_ward_name"))).otherwise(search_location(F.col("city_ward_name"))).alias("search_location"),
        F.when(is_html, search_url(F.col("query"))).alias("search_url"),
        "result_limit",
    )


# Columns of a run's search requests, in order.
REQUEST_COLUMNS = ("run_key", "store_idx", "variant_rank", "provider", "provider_rank", "query",
                   "search_location", "search_url", "result_limit")


def distinct_search_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (provider, query, location), with how many stores ask it.

    Partial aggregation collapses popular queries before the shuffle.
    """
    keys = ["provider", "query", "search_location"]
    agg = requests.groupBy(*keys).agg(
        F.min("provider_rank").alias("provider_rank"),
        F.min("search_url").alias("search_url"),
        F.min_by("result_limit", "store_idx").alias("result_limit"),
        F.countDistinct("store_idx").alias("n_stores"),
        F.min("store_idx").alias("first_store_idx"),
    )
    request_id = F.substring(F.sha2(F.concat_ws("\u001f", *[F.coalesce(F.col(k), F.lit("")) for k in keys]), 256), 1, 16)
    return agg.select(
        request_id.alias("request_id"), "provider", "provider_rank", "query", "search_location",
        "search_url", "result_limit", "n_stores", "first_store_idx",
    )
