"""Roster CSV files: charset detection, reading, and header conformance.

Rosters arrive as CSV with English or Japanese headers, in UTF-8 or
Shift-JIS. All files are read together, with every cell a string. Rows keep their
header names in a ``cells`` map, so files with different headers share one DataFrame;
header conformance then maps aliases to canonical columns with map lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources import csv_records

# Header aliases after slugging (strip, lower-case, spaces to '_') -> canonical column.
HEADER_ALIASES = {
    "store_code": ("取引先id", "storecode", "store_code"),
    "store_name": ("事業所名", "storename", "store_name"),
    "city_ward_name": ("市区郡", "citywardname", "city_ward_name"),
    "business_type": ("事業所種別", "businesstype", "business_type"),
    "corporate_number": ("法人番号", "corporatenumber", "corporate_number"),
    "company_name": ("企業名", "company_name"),
    "store_name_jp": ("事業所名_jp", "store_name_jp"),
    "city_ward_name_jp": ("市区郡_jp", "city_ward_name_jp"),
}
# Used for the store code only when no store-code column exists.
ACCOUNT_ID = "account_id"
REQUIRED = ("store_name", "city_ward_name")
# Headers that mark a Japanese-schema roster (both present).
JP_MARKERS = ("事業所名", "市区郡")


def slug(header: str) -> str:
    return header.strip().lower().replace(" ", "_")


def read_roster(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All roster lines of the files: ``source_file``, ``row_index`` (from 0 per file, after
    dropping all-empty lines), ``charset``, ``headers`` and ``cells`` (header -> string)."""
    records = csv_records.csv_records(spark, paths)
    found = csv_records.headers(records)
    named = spark.createDataFrame([(file, list(names)) for file, names in found.items()], "source_file string, headers array<string>")
    rows = csv_records.data_rows(records, max(map(len, found.values()), default=1)).join(named, "source_file")
    values = F.slice("cells", 1, F.size("headers"))
    return rows.select("source_file", "row_index", "charset", "headers", F.map_from_arrays("headers", values).alias("cells"))


def check_headers(headers: tuple[str, ...]) -> str:
    """The schema tag of a header set (``jp`` or ``legacy``); raises when required columns are missing."""
    slugs = {slug(h) for h in headers}
    for column in REQUIRED:
        if not slugs & set(HEADER_ALIASES[column]):
            raise ValueError(f"roster lacks required column {column!r}: {sorted(headers)}")
    return "jp" if all(m in slugs for m in JP_MARKERS) else "legacy"


def conform_roster(rows: DataFrame, header_sets: list[tuple[str, ...]] | None = None) -> DataFrame:
    """Canonical roster columns from ``read_roster`` rows, with ``source_schema``.

    ``header_sets`` (the distinct header tuples of the files) are checked for
    required columns first; a missing one fails the job before any data is read.
    """
    for headers in header_sets or []:
        check_headers(headers)
    m = F.transform_keys(F.col("cells"), lambda k, v: F.replace(F.lower(F.trim(k)), F.lit(" "), F.lit("_")))
    keys = F.transform(F.col("headers"), lambda h: F.replace(F.lower(F.trim(h)), F.lit(" "), F.lit("_")))
    conformed = {c: F.coalesce(*[F.try_element_at(m, F.lit(a)) for a in aliases]) for c, aliases in HEADER_ALIASES.items()}
    has_code_column = F.exists(keys, lambda k: k.isin(*HEADER_ALIASES["store_code"]))
    conformed["store_code"] = F.when(has_code_column, conformed["store_code"]).otherwise(
        F.try_element_at(m, F.lit(ACCOUNT_ID)))
    jp = F.array_contains(keys, JP_MARKERS[0]) & F.array_contains(keys, JP_MARKERS[1])
    return rows.select(
        "row_index", "source_file", F.when(jp, "jp").otherwise("legacy").alias("source_schema"),
        *[v.alias(c) for c, v in conformed.items()])
