"""Pages unwrapped from vendor envelopes, on built rows."""

from __future__ import annotations

import datetime as dt
import json

from storepulse.session import shared_dir
from storepulse.sources import envelopes

T0 = dt.datetime(2026, 1, 5)


def envelope(content) -> str:
    return json.dumps({"results": [{"content": content}]})


def test_pages_land_once_and_the_rest_is_quarantined(spark):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    landed = spark.createDataFrame([
        (1, 10, 200, envelope({"content": "<p>a</p>"}), at(2)), (1, 10, 200, envelope({"content": "<p>a</p>"}), at(2)),
        (2, 10, 200, envelope("<p>later</p>"), at(3)), (3, 10, 200, envelope(" "), at(1)),
        (4, 11, 200, envelope('{"content": "text"}')[:-9], at(1)), (5, 11, None, None, at(4)),
        (6, None, 200, envelope("<p>lost</p>"), at(1)), (7, 99, 200, envelope("<p>stray</p>"), at(1)),
        (8, 12, 200, envelope("<p>known</p>"), at(1)), (9, 13, 200, envelope('{"content": "text"}'), at(1)), (10, 14, 200, envelope(5), at(1)),
    ], "envelope_id bigint, request_id bigint, http_status int, body string, landed_at timestamp")
    requests = spark.createDataFrame([(n, "r", n + 100, f"u{n}", 1 if n == 12 else None) for n in range(10, 16)],
                                     "request_id bigint, run_key string, response_id bigint, url string, fetch_id bigint")
    pages = spark.createDataFrame([(1, "<p>known</p>"), (2, None)], "fetch_id bigint, html string")
    out = shared_dir(spark, "landing_test")
    for _ in range(2):
        found = {r.request_id: (r.html, r.landed_at) for r in envelopes.land_detail_pages(landed, requests, pages, out).collect()}
        assert found == {10: ("<p>a</p>", at(2)), 11: (None, at(4)), 13: ('{"content": "text"}', at(1)), 14: (None, at(1))}
        assert sorted(r.request_id for r in spark.read.parquet(f"{out}/pages").collect()) == [10, 13]
    assert {r.envelope_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()} == {
        3: "no page", 4: "no page", 5: "failed request", 6: "unknown request", 7: "unknown request", 10: "no page"}
