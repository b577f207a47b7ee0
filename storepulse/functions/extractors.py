"""Phrases pulled out of listing text: posting dates, salaries, qualifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import clean, strip

# Posting-date phrases in priority order: "N units ago", "today", "yesterday",
# then a Japanese relative date (N minutes/hours/days/weeks/months ago, today, yesterday).
POSTED_DATE_PATTERNS = (
    r"(?iU)\b\d+\+?\s+(?:minute|hour|day|week|month|year)s?\s+ago\b",
    r"(?iU)\btoday\b",
    r"(?iU)\byesterday\b",
    r"(?U)\d+\s*(?:分前|時間前|日前|週間前|ヶ月前|か月前)|本日|昨日",
)

# A yen amount: '¥'/'￥' with an optional second '¥' amount after '-', '〜' or '~',
# then an optional period cut to its first letter; or a number followed by 'yen'.
SALARY_PATTERN = (
    r"(?iU)[¥￥]\s?\d[\d,]*(?:\s?[-〜~]\s?[¥￥]\s?\d[\d,]*)?(?:/[hmyd])?"
    r"|\d[\d,]*\s?yen\b"
)

# Text after "Minimum qualification(s)" up to a full stop, semicolon or bar.
QUALIFICATION_PATTERN = r"(?iU)minimum qualifications?\s*:?\s*([^.;|]*)"


def _substr(text: Column, pattern: str) -> Column:
    m = F.regexp_extract(text, pattern, 0)
    return F.when(F.length(m) > 0, m)


def posted_date(text: Column) -> Column:
    """The first posting-date phrase by priority, as written, or NULL."""
    s = strip(text)
    return F.coalesce(*[_substr(s, p) for p in POSTED_DATE_PATTERNS])


def salary(text: Column) -> Column:
    """The first yen amount or range in the text, kept as text, or NULL."""
    return clean(_substr(strip(text), SALARY_PATTERN))


def minimum_qualifications(text: Column) -> Column:
    """Stated minimum qualifications, or NULL."""
    return clean(F.regexp_extract(text, QUALIFICATION_PATTERN, 1))
