"""Detail pages: postings in all their shapes, and markup that is broken on purpose. All pages are made up for the test."""

from __future__ import annotations

import json

import pytest

from storepulse.operators import pages


def parsed(spark, bodies: dict[str, str]):
    rows = [(i, "r", url, body, None) for i, (url, body) in enumerate(bodies.items())]
    return pages.parsed_pages(spark.createDataFrame(rows, "fetch_id long, run_key string, url string, html string, fetched_at timestamp"))


def script(data, kind: str = "application/ld+json") -> str:
    return f'<script type="{kind}">{data if isinstance(data, str) else json.dumps(data)}</script>'


def test_postings_in_every_shape(spark):
    full = {"@type": ["Thing", "JOBPOSTING"], "name": "Cook", "hiringOrganization": [{"legalName": "Nova KK"}],
            "jobLocation": {"address": {"addressLocality": "Osaka", "addressCountry": {"name": "JP"}}}, "employmentType": ["PART_TIME", "TEMPORARY"],
            "baseSalary": {"@type": "MonetaryAmount", "currency": "USD", "value": {"minValue": 9, "maxValue": 12}}}
    bodies = {
        "a": script({"@graph": [{"@type": "JobPosting", "title": "Short"}, {"mainEntity": full}]}),
        "b": script({"@type": "JobPosting", "title": "Clerk", "hiringOrganization": "Shop", "jobLocation": {"name": "Kobe"},
                     "baseSalary": {"minValue": 5, "maxValue": 5, "value": 5}, "datePosted": "2026-01-02"}),
        "c": script('{"@type": "JobPosting", "title": ') + script({"@type": "WebPage"}),
    }
    found = {r.url: tuple(r)[2:] for r in pages.postings_from_jsonld(parsed(spark, bodies)).collect()}
    assert found == {"a": ("Cook", "Nova KK", "Osaka, JP", "USD 9 - 12", "PART_TIME, TEMPORARY", None),
                     "b": ("Clerk", "Shop", "Kobe", "JPY 5", None, "2026-01-02")}


def test_application_state_counts_on_job_boards_only(spark):
    state = '<script>window.data = {"page": {"job": {"jobTitle": "Baker", "companyName": "Nova", "jobTypes": ["アルバイト"]}}}; go()</script>'
    found = pages.postings_from_app_state(parsed(spark, {"https://townwork.net/1": state, "https://shop.example/1": state})).collect()
    assert [(r.url, r.title, r.company, r.job_type) for r in found] == [("https://townwork.net/1", "Baker", "Nova", "Part-time")]


@pytest.mark.parametrize("body", ["<p>" * 5000 + "deep", "<li>" * 5000 + "deep", script("[" * 100_000) + "deep", script('{"@type":"JobPosting","title":"\\ud83d"}') + "deep"])
def test_broken_pages_give_rows(spark, body):
    found = pages.enrich_detail_pages(spark.createDataFrame([(1, "r", "u", body, None)], "fetch_id long, run_key string, url string, html string, fetched_at timestamp"))
    assert found.count() == 1
    assert pages.page_metadata(parsed(spark, {"u": body})).first().body_text == "deep"


def test_rules_search_the_whole_page_but_publish_its_start(spark):
    body = "<p>" + "word " * 4000 + "Minimum qualifications: a licence. More</p>"
    page = parsed(spark, {"u": body})
    assert pages.page_enrichment_row(page).first().minimum_qualifications == "a licence"
    assert len(pages.page_metadata(page).first().body_text) == 12_001


def test_application_state_is_read_from_javascript_and_from_strings(spark):
    plain = '<script>window.data = {"job": {"jobTitle": "Baker\'s", "companyName": "Nova"}};</script>'
    literal = "<script>window.data = {job: {jobTitle: 'Baker\\'s', /* shop */ companyName: \"Nova\", count: undefined,},}; start()</script>"
    held = '<script>window.data = JSON.parse("{\\"job\\": {\\"jobTitle\\": \\"Baker\'s\\", \\"companyName\\": \\"Nova\\"}}")</script>'
    code = "<script>window.data = {job: function() { return {jobTitle: title} }}; other = {</script>"
    bodies = {f"https://townwork.net/{i}": body for i, body in enumerate((plain, literal, held, code))}
    found = {r.url[-1]: (r.title, r.company) for r in pages.postings_from_app_state(parsed(spark, bodies)).collect()}
    assert found == {k: ("Baker's", "Nova") for k in "012"}


def test_job_types_in_scripts_go_by_the_surest_key(spark):
    keys = ["employmentType", "employment_type", "jobType", "job_type", "workStyle", "contractType", "workType", "employType", "positionType",
            "koyoKeitai", "kinmuKeitai"]
    bodies = {key: script(f'run({{"{key}": "パート"}})', "text/javascript") for key in keys}
    bodies |= {"雇用形態": script('x = "雇用形態：正社員"', ""), "勤務形態": script("// 勤務形態: 正社員 ", ""), "other": script('{"fooType": "contract"}', "")}
    bodies |= {"order": script('{"workType": "contract", "jobType": "none of these", "employmentType": ["FULL_TIME"]}', ""),
               "unknown": script('{"contentType": "text"}', "")}
    found = {r.url: r.job_type for r in pages.job_type_from_scripts(parsed(spark, bodies)).collect()}
    assert found == {k: "Part-time" for k in keys} | {"雇用形態": "Full-time", "勤務形態": "Full-time", "other": "Contract", "order": "Full-time"}


def test_superseded_fetches_are_hardly_ever_parsed(spark):
    from pyspark.sql import functions as F
    shape = "fetch_id long, run_key string, url string, html string, fetched_at timestamp"
    hot = spark.range(2000).select(F.col("id").alias("fetch_id"), F.lit("r").alias("run_key"), F.lit("hot").alias("url"),
                                   F.concat(F.lit("<title>Cook "), F.col("id"), F.lit("</title>")).alias("html"),
                                   F.timestamp_seconds(F.col("id") % 1999).alias("fetched_at"))
    rest = spark.createDataFrame([(5000, "r", "failed", None, None), (5001, "r", "once", "<title>Baker</title>", None), (5002, "r", "once", None, None)], shape)
    fetched = hot.union(rest)
    found = {r.url: (r.title, r.fetches, r.successful_fetches, r.fetch_id) for r in pages.enrich_detail_pages(fetched).collect()}
    assert found == {"hot": ("Cook 1998", 2000, 2000, 1998), "failed": (None, 1, None, None), "once": ("Baker", 2, 1, 5001)}
    assert pages.chosen_pages(fetched, pages.latest_fetches(fetched)).count() < 300
