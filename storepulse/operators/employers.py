"""Who hires and what they pay, from listings and from the postings of detail pages."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storepulse.functions.text import clean
from storepulse.operators.pages import fullest_posting, json_items, json_part

# Names shorter than this, such as a dash, say nothing about an employer.
SHORTEST_NAME = 2


@F.arrow_udf(StringType())
def _compatible(text: pa.Array) -> pa.Array:
    """Full-width and half-width forms of characters made equal (NFKC)."""
    return pc.utf8_normalize(text, form="NFKC")


def plain_name(name: Column) -> Column:
    """A company or store name without differences of width, case and white space."""
    return F.regexp_replace(F.lower(_compatible(name)), r"(?U)\s+", "")


def verify_employers(hiring: DataFrame, listings: DataFrame) -> DataFrame:
    """Per hiring store: listings that name the store or its company as employer, that name another, and that name none.

    ``hiring`` has the ``response_id`` that decided each store, and the store's names.
    """
    stores = hiring.select("run_key", "store_idx", "response_id", plain_name("store_name").alias("store"), plain_name("company_name").alias("owner"))
    offers = listings.select("response_id", clean(F.col("company")).isNull().alias("nameless"), plain_name("company").alias("employer"))

    def names(known: str) -> Column:
        a, b = F.col("employer"), F.col(known)
        long_enough = (F.length(a) >= SHORTEST_NAME) & (F.length(b) >= SHORTEST_NAME)
        return F.coalesce(long_enough & (a.contains(b) | b.contains(a)), F.lit(False))
    own = names("store") | names("owner")
    nameless = F.col("nameless")
    return stores.join(offers, "response_id", "left").groupBy("run_key", "store_idx").agg(
        F.count("nameless").alias("listings"), F.count_if(~nameless & own).alias("own"), F.count_if(~nameless & ~own).alias("other"),
        F.count_if(nameless).alias("unnamed"))


def _amount(value: Column) -> Column:
    return clean(value).try_cast("double")


def hourly_pay(posting: Column) -> Column:
    """Hourly pay in yen that a JobPosting offers: its amount, or the middle of its range."""
    salary = F.get_json_object(posting, "$.baseSalary")
    inner = F.get_json_object(salary, "$.value")
    low, high, single = (_amount(F.get_json_object(inner, f"$.{name}")) for name in ("minValue", "maxValue", "value"))
    pay = F.when(inner.startswith("{"), F.coalesce((low + high) / 2, low, high, single)).otherwise(_amount(inner))
    told = lambda name: F.upper(F.coalesce(json_part(inner, name), json_part(salary, name)))
    counted = (told("unitText") == "HOUR") & (F.coalesce(told("currency"), F.lit("JPY")) == "JPY") & (pay > 0) & (pay < float("inf"))
    return F.when(counted, pay)


def posting_city(posting: Column) -> Column:
    """City of the first workplace that has one."""
    cities = F.transform(json_items(F.get_json_object(posting, "$.jobLocation")), lambda place: clean(F.get_json_object(place, "$.address.addressLocality")))
    return F.get(F.filter(cities, lambda city: city.isNotNull()), 0)


def hourly_pay_by_city(pages: DataFrame) -> DataFrame:
    """Per run and city: number of postings with an hourly pay, and its lowest, median and highest value.

    The latest fetch of a page that has a posting counts. Only pay and city leave the page.
    """
    posting = fullest_posting(F.col("postings"))["json"]
    offers = pages.where(F.size("postings") > 0).select("run_key", "url", "fetched_at", "fetch_id", posting.alias("posting")).select(
        "run_key", "url", F.struct("fetched_at", "fetch_id").alias("fetch"),
        F.struct(hourly_pay(F.col("posting")).alias("pay"), posting_city(F.col("posting")).alias("city")).alias("offer"))
    latest = offers.groupBy("run_key", "url").agg(F.max_by("offer", "fetch").alias("offer")).select("run_key", "offer.*").where("pay IS NOT NULL")
    return latest.groupBy("run_key", "city").agg(
        F.count("*").alias("postings"), F.min("pay").alias("low_pay"), F.median("pay").alias("median_pay"), F.max("pay").alias("high_pay"))
