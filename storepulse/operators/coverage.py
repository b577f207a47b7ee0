"""Per-store listing coverage: counts, board flags and a representative listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.media import PRIORITY_BOARDS, attribute_media
from storepulse.functions.titles import clean_title
from storepulse.functions.urls import resolve_listing_url

FLAG_COLUMNS = {"Indeed": "indeed_listed", "Baitoru": "baitoru_listed", "Mynavi Baito": "mynavi_baito_listed"}


def listing_score(url: Column, title: Column) -> Column:
    """2 for a direct http(s) URL plus 1 for a real (display) title."""
    url_ok = F.when(resolve_listing_url(url).isNotNull(), 2).otherwise(0)
    title_ok = F.when(clean_title(title, "display").isNotNull(), 1).otherwise(0)
    return (url_ok + title_ok).cast("int")


def _representative(listings: DataFrame, keys: list[str]) -> Column:
    rep = F.struct(
        "pos", F.col("_score").alias("score"), clean_title(F.col("title"), "display").alias("job_title"),
        F.coalesce(resolve_listing_url(F.col("url")), F.col("url")).alias("job_url"),
        F.col("job_type"), F.col("_media").alias("media_name"),
    )
    return F.min_by(rep, F.struct((-F.col("_score")).alias("s"), F.col("pos")))


def representative_listing(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the listing with the best score, lowest ``pos`` on ties."""
    scored = listings.withColumns({
        "_score": listing_score(F.col("url"), F.col("title")),
        "_media": attribute_media(F.col("url"), F.col("company")),
    })
    return scored.groupBy(*keys).agg(_representative(scored, keys).alias("r")).select(
        *keys, "r.pos", "r.score", "r.job_title", "r.job_url", "r.job_type", "r.media_name")


def store_media_coverage(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Job count, board flags, other-listing count and representative per group.

    A listing whose board is unknown (NULL) counts as other. One aggregate
    with partial aggregation computes everything.
    """
    scored = listings.withColumns({
        "_score": listing_score(F.col("url"), F.col("title")),
        "_media": attribute_media(F.col("url"), F.col("company")),
    })
    media = F.col("_media")
    aggs = [F.count("*").alias("job_count")]
    aggs += [F.coalesce(F.bool_or(media == board), F.lit(False)).alias(col) for board, col in FLAG_COLUMNS.items()]
    aggs += [F.count_if(media.isNull() | ~media.isin(*PRIORITY_BOARDS)).alias("other_media_count"),
             _representative(scored, keys).alias("r")]
    return scored.groupBy(*keys).agg(*aggs).select(
        *keys, "job_count", *FLAG_COLUMNS.values(), "other_media_count",
        F.col("r.job_title").alias("job_title"), F.col("r.job_url").alias("job_url"),
        F.col("r.job_type").alias("job_type"), F.col("r.media_name").alias("representative_media"),
    )


def representative_media_flags(coverage: DataFrame, keys: list[str]) -> DataFrame:
    """Board flags recomputed from the representative listing alone (as in the final export)."""
    m = F.col("representative_media")
    return coverage.select(*keys, *[F.coalesce(m == board, F.lit(False)).alias(col) for board, col in FLAG_COLUMNS.items()])
