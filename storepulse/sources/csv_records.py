"""Records of CSV files, with many tasks reading one file.

Files are read line by line, so Spark can split them anywhere. A quoted cell may hold line
breaks: a line begins a record if the number of quotes before it in the file is even. These
numbers come from sums over blocks of lines, so no task reads a whole file. Neither line breaks
nor quotes are ever part of another sign in UTF-8 or Shift-JIS, so all of this works on bytes,
and a file is UTF-8 if each of its lines is.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.ordinal import with_ordinal, with_running
from storepulse.sources.files import with_file_order

UTF8 = "UTF-8"
SHIFT_JIS = "Shift_JIS"


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Each record's ``source_file``, the number of its first line (``line_no``, from 0), ``charset`` and ``text``.

    Files that aren't valid UTF-8 are read as Shift-JIS. A byte-order mark is left out, and so are
    empty lines between records. Partition columns of the folder are kept.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines = with_file_order(spark.read.option("lineSep", "\n").text(paths), "line_no", "source_file")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    counted = with_running(lines, "line_no", "quotes", quotes, ("source_file",))
    begins = (F.col("quotes") - quotes) % 2 == 0
    started = with_running(counted, "line_no", "record", F.when(begins, F.col("line_no")), ("source_file",), largest=True)
    folders = [c for c in lines.columns if c not in ("value", "source_file", "line_no")]
    whole = started.groupBy("source_file", *folders, F.col("record").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["value"]), "\n")
    charsets = lines.groupBy("source_file").agg(F.when(F.bool_and(F.is_valid_utf8("value")), UTF8).otherwise(SHIFT_JIS).alias("charset"))
    read = F.when(F.col("charset") == UTF8, text).otherwise(F.decode(text.cast("binary"), SHIFT_JIS))
    records = whole.join(charsets, "source_file").select(
        "source_file", *folders, "line_no", "charset", F.regexp_replace(read, r"^\x{feff}|\r$", "").alias("text"))
    return records.where("text != ''")


def headers(records: DataFrame) -> dict[str, tuple[str, ...]]:
    """Header cells of every file, from its first record."""
    first = records.groupBy("source_file").agg(F.min_by("text", "line_no").alias("text")).collect()
    return {file: tuple(cell.strip() for cell in next(csv.reader([text]))) for file, text in first}


def cells(text: Column, width: int) -> Column:
    """The first ``width`` cells of a record as an array of strings; missing and empty ones are NULL."""
    row = F.from_csv(text, ", ".join(f"_c{i} string" for i in range(width)), {"escape": '"'})
    return F.transform(F.array(row), lambda r: F.array(*(r[f"_c{i}"] for i in range(width))))[0]


def data_rows(records: DataFrame, width: int, name: str = "row_index") -> DataFrame:
    """Records behind the headers that have any cell, with their ``cells`` and their number in the file (from 0)."""
    first = records.groupBy("source_file").agg(F.min("line_no").alias("header"))
    rows = records.join(first, "source_file").where(F.col("line_no") > F.col("header")).withColumn("cells", cells(F.col("text"), width))
    return with_ordinal(rows.where(F.exists("cells", lambda c: c.isNotNull())), "line_no", name, ("source_file",)).drop("line_no", "header", "text")
