"""Cleansing and classification rules, checked value by value.

Every rule is a Column expression; each test evaluates it over a small
DataFrame of hand-picked strings (including blanks, NULLs and odd spacing)
and compares with the expected output in the same order.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.functions.encoding import repair_text
from storepulse.functions.extractors import minimum_qualifications, posted_date, salary
from storepulse.functions.media import attribute_media
from storepulse.functions.places import brand_alias, search_location
from storepulse.functions.text import clean, clean_not_nan, strip
from storepulse.functions.titles import clean_title
from storepulse.functions.urls import is_job_link, resolve_listing_url, unwrap_redirect
from storepulse.operators.search_terms import base_query


def apply(spark, rule, inputs, *more):
    """Evaluate ``rule(col("a"), col("b"), ...)`` for each input row, in input order."""
    width = 1 + len(more)
    rows = [(i, *vals) for i, vals in enumerate(zip(inputs, *more))] if more else [(i, v) for i, v in enumerate(inputs)]
    names = ["i"] + ["a", "b", "c"][:width]
    schema = ", ".join(["i int"] + [f"{n} string" for n in names[1:]])
    df = spark.createDataFrame(rows, schema)
    out = df.select("i", rule(*[F.col(n) for n in names[1:]]).alias("out")).orderBy("i")
    return [r.out for r in out.collect()]


def mojibake(text: str) -> str:
    """The Latin-1 reading of the UTF-8 bytes of ``text``."""
    return text.encode("utf-8").decode("latin-1")


def test_strip_removes_unicode_spaces_and_clean_nulls_blanks(spark):
    inputs = ["  a b  ", "\t　x　", "　 \t", "", None, "nan"]
    assert apply(spark, strip, inputs) == ["a b", "x", "", "", None, "nan"]
    assert apply(spark, clean, inputs) == ["a b", "x", None, None, None, "nan"]
    assert apply(spark, clean_not_nan, inputs + ["NaN"]) == ["a b", "x", None, None, None, None, None]


def test_clean_title_display_mode(spark):
    inputs = ["Indeed", "Acme 採用サイト", "acme.example/x", "Node.js", " Barista ", "nan",
              "see https://a.example/x", "www.acme", "ab", None, "　", "https:// x"]
    assert apply(spark, lambda c: clean_title(c, "display"), inputs) == [
        None, None, None, None, "Barista", None, None, None, "ab", None, None, None]


def test_clean_title_card_mode(spark):
    inputs = ["Indeed", "INDEED.COM", "タウンワーク", "ab", "abc", "nan", "acme.example/x", " 採用ページ "]
    assert apply(spark, lambda c: clean_title(c, "card"), inputs) == [
        None, None, None, None, "abc", "nan", "acme.example/x", None]


def test_repair_text_encoding(spark):
    # Misread text is made up for this test.
    inputs = [mojibake("正社員"), "Café", "正社員", mojibake("a正"), None, "plain"]
    out = apply(spark, repair_text, inputs)
    assert out == ["正社員", "Café", "正社員", mojibake("a正"), None, "plain"]
    # Repairing twice equals repairing once.
    assert apply(spark, repair_text, out) == out


def test_repair_text_cp1252_reading(spark):
    # A cp1252 reading maps some bytes to characters outside Latin-1 (e.g. U+2026).
    word = "求人募集"
    misread = word.encode("utf-8").decode("cp1252", errors="replace")
    if "�" in misread:
        pytest.skip("this word has bytes cp1252 leaves undefined")
    assert apply(spark, repair_text, [misread]) == [word]


def test_posted_date_priority(spark):
    inputs = ["Today, or 3 days ago", "３日前", "posted yesterday", "本日公開", "12+ hours ago",
              "no date here", None, "2 Weeks Ago and today"]
    assert apply(spark, posted_date, inputs) == [
        "3 days ago", "３日前", "yesterday", "本日", "12+ hours ago", None, None, "2 Weeks Ago"]


def test_salary_phrases(spark):
    inputs = ["¥1,200/hour", "900 yen", "時給1200円", "￥1,000〜￥1,500/month and more", None, "pay ¥ 950"]
    assert apply(spark, salary, inputs) == ["¥1,200/h", "900 yen", None, "￥1,000〜￥1,500/m", None, "¥ 950"]


def test_minimum_qualifications(spark):
    inputs = ["Minimum qualifications: 2 years. More.", "minimum qualification none", "MINIMUM QUALIFICATIONS:  | x",
              "nothing", None]
    assert apply(spark, minimum_qualifications, inputs) == ["2 years", "none", None, None, None]


def test_attribute_media(spark):
    urls = ["https://baito.mynavi.example/?from=indeed", None, "https://jp.indeed.com/viewjob", "https://x.example/job",
            "https://www.baitoru.com/x", "https://x.example/a", "https://TOWNWORK.net/a"]
    companies = ["Acme", "Indeed", None, " Acme ", None, "　", None]
    assert apply(spark, attribute_media, urls, companies) == [
        "Mynavi Baito", "Indeed", "Indeed", "Acme", "Baitoru", None, "Townwork"]


def test_brand_alias_first_token_wins(spark):
    inputs = ["FamilyMart Kita", "LAWSON x 7-Eleven", "7-eleven shop", "Ｌａｗｓｏｎ", "mcdonald's", None, "café"]
    assert apply(spark, brand_alias, inputs) == [
        "ファミリーマート", "ローソン", "セブンイレブン", None, "マクドナルド", None, None]


def test_search_location(spark):
    inputs = ["Osaka City Kita Ward", "Shibuya Ward", "Osaka City", "大阪市北区", "  Kyoto  ", None, "Ward"]
    assert apply(spark, search_location, inputs) == [
        "Osaka, Japan", "Shibuya, Japan", "Osaka City", "大阪市北区", "Kyoto", None, ""]


def test_base_query_cut_to_limit(spark):
    long_name = "店" * 160
    out = apply(spark, lambda a, b: base_query(a, b, 150), ["Lawson A", long_name, " x "], ["Kita", "北区", None])
    assert out[0] == "Lawson A Kita"
    assert out[1] == "店" * 150
    assert out[2] == "x"
    assert apply(spark, lambda a, b: base_query(a, b, 0), ["abc"], ["d"]) == ["a"]


def test_resolve_listing_urls(spark):
    inputs = [
        "/url?q=https%3A%2F%2Fa.example%2Fx%2520y",
        "/jobs/1",
        "//b.example/p",
        "https://www.google.com/url?sa=t&url=ftp://x&q=https://c.example/q%2Bz",
        "https://d.example/ok",
        "/url?q=notaurl",
        None,
        "mailto:x@y.example",
    ]
    assert apply(spark, resolve_listing_url, inputs) == [
        "https://a.example/x y", None, "https://b.example/p", "https://c.example/q+z", "https://d.example/ok",
        None, None, None]
    assert apply(spark, unwrap_redirect, ["/url?q=notaurl"]) == ["/url?q=notaurl"]


def test_job_links(spark):
    inputs = ["https://a.example/JOBS/1", "https://a.example/s?p=/jobs/", "/search?ibp=google_jobs_apply",
              "/url?q=https%3A%2F%2Fb.example%2Fjobs%2F2", "https://a.example/job/1", None, ""]
    assert apply(spark, is_job_link, inputs) == [True, False, True, True, False, False, False]
