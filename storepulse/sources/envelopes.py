"""Detail pages from vendor envelopes.

A vendor answers a page request with a JSON envelope around the page. Envelopes may
be cut short, empty, landed twice, or belong to no request that is known.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import strip
from storepulse.session import materialize, path_exists


def enveloped_page(body: Column) -> Column:
    """The page that an envelope holds as its first result's content, or one level deeper; NULL where it has none."""
    content = F.try_variant_get(F.try_parse_json(body), "$.results[0].content", "variant")

    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    page = F.coalesce(text(content), text(F.try_variant_get(content, "$.content", "variant")))
    return F.when(F.length(strip(page)) > 0, page)


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every envelope with its page, if the request succeeded and it holds one."""
    return envelopes.select("envelope_id", "request_id", "http_status", "landed_at",
                            F.when(F.col("http_status") == 200, enveloped_page(F.col("body"))).alias("html"))


def requested_pages(unwrapped: DataFrame, requests: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """One row per answered request whose page isn't among ``detail_pages`` yet.

    The earliest envelope with a page counts. Requests that no envelope answered with
    one have a NULL page and the time of their latest envelope.
    """
    usable = F.col("html").isNotNull()
    order = F.struct("landed_at", "envelope_id")
    answers = unwrapped.where("request_id IS NOT NULL").groupBy("request_id").agg(
        F.min_by(F.struct("html", "landed_at"), F.when(usable, order)).alias("page"), F.max("landed_at").alias("latest"))
    there = detail_pages.where("html IS NOT NULL").select("fetch_id")
    served = requests.where("fetch_id IS NOT NULL").join(there, "fetch_id", "left_semi").select("request_id")
    return requests.select("request_id", "run_key", "response_id", "url").join(served, "request_id", "left_anti").join(answers, "request_id").select(
        "request_id", "run_key", "response_id", "url", "page.html", F.coalesce("page.landed_at", "latest").alias("landed_at"))


def rejected_envelopes(unwrapped: DataFrame, requests: DataFrame) -> DataFrame:
    """Envelopes that gave no page or that nobody asked for, with the reason."""
    small = unwrapped.select("envelope_id", "request_id", "http_status", "landed_at", F.col("html").isNull().alias("no_page")).dropDuplicates(["envelope_id"])
    asked = small.where("request_id IS NOT NULL").join(requests.select("request_id", F.lit(True).alias("asked")).distinct(), "request_id", "left")
    lost = small.where("request_id IS NULL").withColumn("asked", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("asked").isNull(), "unknown request").when(~F.col("http_status").eqNullSafe(F.lit(200)), "failed request")
              .when(F.col("no_page"), "no page"))
    return asked.unionByName(lost).select("envelope_id", "request_id", "http_status", "landed_at", reason.alias("reason")).where("reason IS NOT NULL")


def land_detail_pages(envelopes: DataFrame, requests: DataFrame, detail_pages: DataFrame, out_dir: str) -> DataFrame:
    """Add the pages of new envelopes to the table ``out_dir``/pages and return the answered requests.

    Pages that the table has already are not added again. Envelopes that gave no
    page are listed in ``out_dir``/quarantine.
    """
    unwrapped = materialize(unwrap_envelopes(envelopes), "unwrapped_envelopes")
    found = requested_pages(unwrapped, requests, detail_pages)
    table = os.path.join(out_dir, "pages")
    new = found.where("html IS NOT NULL")
    if path_exists(found.sparkSession, table):
        new = new.join(found.sparkSession.read.parquet(table).select("request_id"), "request_id", "left_anti")
    new.write.mode("append").parquet(table)
    rejected_envelopes(unwrapped, requests).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return found
