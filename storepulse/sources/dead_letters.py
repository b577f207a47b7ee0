"""Dead-letter files: JSON lines naming stores that failed in a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ("store_code", "company_name", "store_name", "city_ward_name")


# Reference statement of read_dead_letters in DuckDB SQL over dead_letter_lines.
READ_DEAD_LETTERS_SQL = f"""
WITH p AS (SELECT line_id, run_key, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j
           FROM dead_letter_lines),
u AS (SELECT * FROM p
      WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.index') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.record') = 'OBJECT')
SELECT run_key, CAST(json_extract(j, '$.index') AS BIGINT) AS "index",
       {", ".join(f"json_extract_string(j, '$.record.{f}') AS {f}" for f in RECORD_FIELDS)},
       CASE WHEN json_type(j, '$.error') = 'VARCHAR' THEN json_extract_string(j, '$.error') END AS error,
       line_id
FROM u
QUALIFY row_number() OVER (PARTITION BY run_key, CAST(json_extract(j, '$.index') AS BIGINT) ORDER BY line_id DESC) = 1
"""


def _is(kind: str, value) -> F.Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def parse_dead_letter_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and whether it is usable.

    A usable line is a JSON object whose ``index`` is an integer and whose
    ``record`` is an object. Anything else (blank, cut short, an index given
    as a string) is kept with ``usable`` false so it can be counted.
    """
    v = F.try_parse_json(F.col("line"))
    index = F.try_variant_get(v, "$.index", "bigint")
    usable = (
        _is("OBJECT", v)
        & _is("BIGINT", F.try_variant_get(v, "$.index", "variant"))
        & _is("OBJECT", F.try_variant_get(v, "$.record", "variant"))
    )
    err = F.try_variant_get(v, "$.error", "variant")
    return lines.select(
        "run_key", "line_id", "file_name", usable.alias("usable"), index.alias("index"),
        *[F.try_variant_get(v, f"$.record.{f}", "string").alias(f) for f in RECORD_FIELDS],
        F.when(_is("STRING", err), F.try_variant_get(v, "$.error", "string")).alias("error"),
    )


def read_dead_letters(lines: DataFrame) -> DataFrame:
    """One row per (run_key, index) of usable lines; the latest line (highest line_id) wins."""
    usable = parse_dead_letter_lines(lines).filter(F.col("usable"))
    latest = usable.groupBy("run_key", "index").agg(
        F.max_by(F.struct(*RECORD_FIELDS, "error", "line_id"), F.col("line_id")).alias("d"))
    return latest.select("run_key", "index", *[F.col("d")[f].alias(f) for f in RECORD_FIELDS],
                         F.col("d.error").alias("error"), F.col("d.line_id").alias("line_id"))


def skipped_line_counts(lines: DataFrame) -> DataFrame:
    """Per run: dead-letter lines that could not be used."""
    return parse_dead_letter_lines(lines).groupBy("run_key").agg(F.count_if(~F.col("usable")).alias("skipped_lines"))
