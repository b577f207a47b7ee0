"""Employers and pay of postings, on built rows."""

from __future__ import annotations

import json

from storepulse.operators import employers
from storepulse.operators.pages import parsed_pages


def test_listings_that_name_the_store(spark):
    hiring = spark.createDataFrame([("r", 1, 10, "Lawson Kita", None), ("r", 2, 20, "Cafe Kita", "-"), ("r", 3, 30, "Bar", None)],
                                   "run_key string, store_idx bigint, response_id bigint, store_name string, company_name string")
    listings = spark.createDataFrame([(10, "ＬＡＷＳＯＮ"), (10, "　"), (10, None), (20, "Indeed"), (20, "-"), (20, "The cafe　kita Ltd")],
                                     "response_id bigint, company string")
    got = {r.store_idx: tuple(r)[2:] for r in employers.verify_employers(hiring, listings).collect()}
    assert got == {1: (3, 1, 0, 2), 2: (3, 1, 2, 0), 3: (0, 0, 0, 0)}


def test_hourly_pay(spark):
    def page(n, salary, city="Kita", url=None):
        posting = {"@type": "JobPosting", "title": "Crew", "baseSalary": salary, "jobLocation": [{"name": "x"}, {"address": {"addressLocality": city}}]}
        html = f'<html><script type="application/ld+json">{json.dumps(posting)}</script></html>'
        return (n, html, "r", url or f"u{n}", None)

    def hour(**value):
        return {"currency": "jpy", "value": {"unitText": "hour", **value}}
    pages = spark.createDataFrame([
        page(1, hour(minValue="1000", maxValue=1200)), page(2, hour(value=1300)), page(3, {"value": 900, "unitText": "HOUR"}),
        page(4, hour(minValue=2000), " "), page(5, {"value": 250000, "unitText": "MONTH"}), page(6, {**hour(value=20), "currency": "USD"}),
        page(7, hour(value=0)), page(8, 1500), page(9, hour(value=5000), url="same"), page(10, hour(value=1400), url="same"),
    ], "fetch_id bigint, html string, run_key string, url string, fetched_at timestamp")
    got = {r.city: tuple(r)[2:] for r in employers.hourly_pay_by_city(parsed_pages(pages)).collect()}
    assert got == {"Kita": (4, 900.0, 1200.0, 1400.0), None: (1, 2000.0, 2000.0, 2000.0)}
