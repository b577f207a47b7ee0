"""Roster validation and de-duplication.

A roster line is a store only if it has a usable name and city. Within one
roster file, lines that agree on (code, name, city) after trimming and
lower-casing are one store; the earliest line is kept and its ``row_index``
becomes the store's ``store_idx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import clean, strip

VALUE_COLUMNS = (
    "store_code", "company_name", "store_name", "city_ward_name", "business_type",
    "corporate_number", "store_name_jp", "city_ward_name_jp",
)
REASON_BLANK = "blank_or_invalid_value"
REASON_DUPLICATE = "duplicate"

# The characters a trim removes: every character Python counts as white space
# (Unicode spaces, U+3000, line breaks and the separators U+001C-U+001F).
SPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def sql_trimmed(column: str) -> str:
    """DuckDB expression: the column trimmed of white space, NULL when empty."""
    return f"nullif(trim({column}, '{SPACE_CHARS}'), '')"


# Reference statements of the roster jobs in DuckDB SQL over a view named
# store_roster; tests run them beside the Spark jobs and compare the rows.
CHECKED_LINES_SQL = f"""
SELECT row_index, source_file, source_schema,
       {", ".join(f"{sql_trimmed(c)} AS {c}" for c in VALUE_COLUMNS)}
FROM store_roster
WHERE coalesce({", ".join(VALUE_COLUMNS)}) IS NOT NULL
"""

VALIDATE_STORES_SQL = f"""
SELECT row_index, source_file, store_code,
       CASE WHEN lower(company_name) = 'nan' THEN NULL ELSE company_name END AS company_name,
       store_name, city_ward_name, store_name_jp, city_ward_name_jp,
       CASE WHEN store_name IS NULL OR lower(store_name) = 'nan'
              OR city_ward_name IS NULL OR lower(city_ward_name) = 'nan'
            THEN '{REASON_BLANK}' END AS reason
FROM ({CHECKED_LINES_SQL})
"""

DEDUPE_STORES_SQL = f"""
SELECT row_index, source_file, store_idx,
       CASE WHEN row_index = store_idx THEN 'valid' ELSE 'skipped' END AS status,
       CASE WHEN row_index <> store_idx THEN '{REASON_DUPLICATE}' END AS reason
FROM (
  SELECT row_index, source_file,
         min(row_index) OVER (PARTITION BY source_file, lower(store_code), lower(store_name), lower(city_ward_name))
           AS store_idx
  FROM ({VALIDATE_STORES_SQL}) WHERE reason IS NULL)
"""

VALIDATION_LOG_SQL = f"""
SELECT t.row_index, t.source_file, t.store_name, t.city_ward_name, t.business_type, t.corporate_number,
       t.store_name_jp, t.city_ward_name_jp,
       CASE WHEN d.status = 'valid' THEN 'valid' ELSE 'skipped' END AS validation_status,
       coalesce(v.reason, d.reason) AS validation_reason
FROM ({CHECKED_LINES_SQL}) t
JOIN ({VALIDATE_STORES_SQL}) v USING (row_index)
LEFT JOIN ({DEDUPE_STORES_SQL}) d USING (row_index)
"""

# Valid stores (the kept line of each store) with their trimmed values.
VALID_STORES_SQL = f"""
SELECT v.row_index AS store_idx, v.*
FROM ({VALIDATE_STORES_SQL}) v JOIN ({DEDUPE_STORES_SQL}) d USING (row_index)
WHERE d.status = 'valid'
"""


def non_empty_lines(roster: DataFrame) -> DataFrame:
    """Roster lines with at least one non-NULL value cell."""
    return roster.filter(F.coalesce(*[F.col(c) for c in VALUE_COLUMNS]).isNotNull())


def _blank_or_nan(col):
    return col.isNull() | (F.lower(col) == "nan")


def checked_lines(roster: DataFrame) -> DataFrame:
    """All non-empty lines with trimmed values and a validation reason (or NULL)."""
    trimmed = non_empty_lines(roster).select(
        "row_index", "source_file", "source_schema", *[clean(F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
    return trimmed.withColumns({
        "company_name": F.when(~_blank_or_nan(F.col("company_name")), F.col("company_name")),
        "reason": F.when(
            _blank_or_nan(F.col("store_name")) | _blank_or_nan(F.col("city_ward_name")), F.lit(REASON_BLANK)
        ),
    })


def validate_stores(roster: DataFrame) -> DataFrame:
    """One row per non-empty line: trimmed identity and ``blank_or_invalid_value`` or NULL."""
    return checked_lines(roster).select(
        "row_index", "source_file", "store_code", "company_name", "store_name", "city_ward_name",
        "store_name_jp", "city_ward_name_jp", "reason",
    )


def _dedupe_key(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_k_code": F.lower(F.col("store_code")),
        "_k_name": F.lower(F.col("store_name")),
        "_k_city": F.lower(F.col("city_ward_name")),
    })


def line_status(roster: DataFrame) -> DataFrame:
    """Every valid-looking line with the ``store_idx`` of the store it belongs to.

    The first line per key is found with an aggregate (partial aggregation keeps
    a hot key such as a repeated placeholder store cheap) and joined back with
    null-safe equality so that missing codes compare equal.
    """
    ok = _dedupe_key(checked_lines(roster).filter(F.col("reason").isNull()))
    keys = ["source_file", "_k_code", "_k_name", "_k_city"]
    first = ok.groupBy(*keys).agg(F.min("row_index").alias("store_idx"))
    cond = [ok[k].eqNullSafe(first[k]) for k in keys]
    joined = ok.join(first, cond, "inner").select(ok["*"], first["store_idx"])
    is_first = F.col("row_index") == F.col("store_idx")
    return joined.drop(*keys[1:]).withColumns({
        "status": F.when(is_first, F.lit("valid")).otherwise(F.lit("skipped")),
        "reason": F.when(~is_first, F.lit(REASON_DUPLICATE)),
    })


def dedupe_stores(roster: DataFrame) -> DataFrame:
    """Status of each valid-looking line: ``valid`` (kept) or ``skipped``/``duplicate``."""
    return line_status(roster).select("row_index", "source_file", "store_idx", "status", "reason")


def valid_stores(roster: DataFrame) -> DataFrame:
    """One row per store: the kept line's trimmed values, ``store_idx`` and schema flag."""
    return (
        line_status(roster)
        .filter(F.col("status") == "valid")
        .withColumn("force_job_suffix", F.col("source_schema") == "jp")
        .drop("status", "reason")
    )


def validation_log(roster: DataFrame) -> DataFrame:
    """One row per non-empty line: ``valid`` or ``skipped`` and the reason."""
    checked = checked_lines(roster)
    status = line_status(roster).select("row_index", F.col("status").alias("_st"), F.col("reason").alias("_dup"))
    return (
        checked.join(status, "row_index", "left")
        .select(
            "row_index", "source_file", "store_name", "city_ward_name", "business_type", "corporate_number",
            "store_name_jp", "city_ward_name_jp",
            F.when(F.col("_st") == "valid", F.lit("valid")).otherwise(F.lit("skipped")).alias("validation_status"),
            F.coalesce(F.col("reason"), F.col("_dup")).alias("validation_reason"),
        )
    )


def stores_of_runs(stores: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each store to the run whose roster file it came from.

    ``runs`` has one row per monthly run, so the planner broadcasts it when its
    measured size is under the broadcast threshold.
    """
    r = runs.select(
        F.col("roster_path").alias("source_file"), "run_key", "pages", "limit_per_query",
        "batch_size", "max_passes", "started_at", "fetched_at", "finished_at",
    )
    return stores.join(r, "source_file", "inner")


def identity(df: DataFrame) -> DataFrame:
    """The four published identity columns, trimmed."""
    return df.withColumns({c: clean(F.col(c)) for c in ("company_name", "store_name", "city_ward_name", "store_code")})


__all__ = [
    "validate_stores", "dedupe_stores", "validation_log", "valid_stores", "stores_of_runs",
    "checked_lines", "line_status", "non_empty_lines", "identity", "strip",
]
