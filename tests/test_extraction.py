"""Listing extraction round trips: pages and JSON bodies rendered from known
fields are parsed back into those fields. All pages here are made up for the test."""

from __future__ import annotations

import gc
import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.operators import html_parse, listings

SCHEMA = "response_id bigint, provider string, http_status int, body string, location string"


def card(cls, title, date, href, company, anchor_text="Indeed"):
    return (f'<div class="{cls}"><h3>{title}</h3><span>{date}</span><span>Kita</span>'
            f'<a title="{company}" href="{href}">{anchor_text}</a></div>')


def html_body(cards):
    page = '<html><body><div id="search">' + "".join(cards) + "</div></body></html>"
    return json.dumps({"results": [{"content": page}]})


def test_html_cards_round_trip(spark):
    cards = [
        card("MQUd2b", "Crew", "3 days ago", "/url?q=https%3A%2F%2Fa.example%2Fjobs%2F1&amp;sa=U", "応募: Acme"),
        card("MQUd2b", "Crew again", "today", "/url?q=https%3A%2F%2Fa.example%2Fjobs%2F1&amp;sa=U", "Acme"),
        card("iFjolb", "a", "yesterday", "//b.example/jobs/2", "直接応募：Beta", anchor_text="Night Crew"),
        card("sMn82b", "Indeed", "２日前", "https://c.example/apply?x=google_jobs_apply", " Gamma "),
        card("MQUd2b", "Not a job", "", "/search?q=more&amp;p=/jobs/", "Acme"),
        '<div class="MQUd2b"><h3>Broken',  # unclosed markup at the end of the page
    ]
    responses = spark.createDataFrame([
        (1, "html", 200, html_body(cards), "Kita Ward"),
        (2, "html", 200, '{"results": [{"content": "<html><bo', "Kita Ward"),  # body cut short
        (3, "html", 500, html_body(cards), "Kita Ward"),
        (4, "json", 200, html_body(cards), "Kita Ward"),
    ], SCHEMA)
    out = listings.listings_from_html(responses).orderBy("response_id", "pos").collect()
    got = [(r.response_id, r.pos, r.url, r.title, r.company, r.posted_date, r.location) for r in out]
    assert got == [
        (1, 0, "https://a.example/jobs/1", "Crew", "Acme", "3 days ago", "Kita Ward"),
        (1, 1, "https://b.example/jobs/2", "Night Crew", "Beta", "yesterday", "Kita Ward"),
        (1, 2, "https://c.example/apply?x=google_jobs_apply", None, "Gamma", "２日前", "Kita Ward"),
    ]


def test_json_results_round_trip(spark):
    jobs = [
        {"title": " Crew ", "company_name": "Acme", "location": "Kita", "description": "Nice",
         "detected_extensions": {"posted_at": "3 days ago"},
         "related_links": [{"link": "https://a.example/1"}], "apply_options": [{"link": "https://x.example"}]},
        {"title": "  ", "job_title": "Cook", "company": "Beta", "job_location": "Minato", "snippet": "s",
         "posted_at": "today", "link": "https://b.example/2"},
        {"title": "Third", "apply_options": [{"link": "https://c.example/3"}]},
    ]
    responses = spark.createDataFrame([
        (1, "json", 200, json.dumps({"jobs_results": jobs}), "x"),
        (1, "json", 200, json.dumps({"jobs_results": jobs}), "x"),  # re-landed copy
        (2, "json", 200, json.dumps({"error": "Google hasn't returned any results for this query."}), "x"),
        (3, "json", 200, '{"jobs_results": [{"title": "cut', "x"),
    ], SCHEMA)
    out = listings.listings_from_json(responses, 2).orderBy("response_id", "pos").collect()
    got = [(r.response_id, r.pos, r.title, r.company, r.location, r.description, r.posted_date, r.url) for r in out]
    assert got == [
        (1, 0, "Crew", "Acme", "Kita", "Nice", "3 days ago", "https://a.example/1"),
        (1, 1, "Cook", "Beta", "Minato", "s", "today", "https://b.example/2"),
    ]
    assert listings.listings_from_json(responses).filter(F.col("pos") == 2).collect()[0].url == "https://c.example/3"


def test_an_odd_element_costs_only_itself(spark):
    import json
    # Invented answers of the JSON provider.
    body = json.dumps({"jobs_results": ["bad", {"title": "A", "related_links": "none"}, 7, None, {"job_title": " B ", "apply_options": [{"link": "u"}]}]})
    rows = spark.createDataFrame([(1, "json", 200, body)], "response_id long, provider string, http_status int, body string")
    found = listings.listings_from_json(rows).orderBy("pos").collect()
    assert [(r.pos, r.title, r.url) for r in found] == [(1, "A", None), (4, "B", "u")]


def test_repair_needs_one_codec_for_the_whole_text(spark):
    from pyspark.sql import functions as F
    from storepulse.functions.encoding import repair_text
    latin = "正社員ぁ".encode().decode("latin-1")
    windows = "求人".encode().decode("cp1252", errors="ignore")
    good = "店長".encode()
    assert all(b not in (0x81, 0x8d, 0x8f, 0x90, 0x9d) for b in good)
    mixed = "ぁ".encode().decode("latin-1") + good.decode("cp1252")
    texts = [latin, good.decode("cp1252"), mixed, "Café", windows]
    out = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(repair_text(F.col("t"))).collect()]
    assert out[:4] == ["正社員ぁ", "店長", mixed, "Café"]


@pytest.mark.parametrize("parse,key,text", [(html_parse.map_search_pages, "response_id", "content"), (html_parse.map_detail_pages, "fetch_id", "html")])
def test_memory_of_parsing_does_not_grow_with_the_batch(parse, key, text):
    page = "<html><body>" + card("MQUd2b", "Crew", "today", "/jobs/1", "Acme") * 400 + "</body></html>"

    def peak(pages: int) -> int:
        batch = pa.RecordBatch.from_pydict({key: range(pages), text: [None, *[page] * (pages - 1)], "run_key": [str(i) for i in range(pages)]})
        gc.collect()
        gc.disable()
        tracemalloc.start()
        try:
            seen = [pair for part in parse(iter([batch])) for pair in zip(part[key].to_pylist(), part["run_key"].to_pylist())]
            assert seen == [(i, str(i)) for i in range(pages)]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            gc.enable()
    assert peak(160) < 1.3 * peak(40)
