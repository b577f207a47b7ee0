"""Enriched detail pages in buckets, so that a few links are looked up without reading all pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raise this with the number of pages; a store keeps the number it was written with.
PAGE_BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("run_key", "url"), F.lit(buckets)).cast("int")


def write_pages(enriched: DataFrame, path: str, buckets: int = PAGE_BUCKETS) -> None:
    """Store one row per (run_key, url), as ``enrich_detail_pages`` returns them, in a folder for each bucket."""
    dealt = enriched.withColumns({"buckets": F.lit(buckets), "bucket": _bucket(buckets)})
    dealt.repartition("bucket").write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path)


def find_pages(listings: DataFrame, path: str) -> DataFrame:
    """The stored pages in the buckets of the listings' links; other buckets are not opened.

    May hold further pages of the same buckets, which a join on (run_key, url) leaves out.
    """
    stored = listings.sparkSession.read.parquet(path)
    number = stored.select("buckets").first()
    links = listings.where(F.col("url").isNotNull())
    # At most as many numbers as there are buckets.
    wanted = [row[0] for row in links.select(_bucket(number[0])).distinct().collect()] if number else []
    return stored.where(F.col("bucket").isin(wanted)).drop("buckets", "bucket")
