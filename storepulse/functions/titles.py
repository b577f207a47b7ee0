"""Job titles that are really board names, careers-site labels or URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import let, strip

# Board and site names that appear in place of a job title (compared lower-cased).
GENERIC_TITLES = (
    "indeed", "indeed.com", "baitoru", "バイトル", "タウンワーク", "townwork", "はたらいく",
    "froma", "求人ボックス", "hrmos", "engage", "recruit", "wantedly", "ジョブカン", "jobcan",
    "タレントパレット",
)
# Careers-site labels: "recruiting site", "recruiting information site", "recruiting page".
CAREERS_SITE_PATTERN = r"採用(?:情報)?サイト|採用ページ"
URL_IN_TITLE_PATTERN = r"(?i)(?:https?://|www\.)\S+"
BARE_DOMAIN_PATTERN = r"^[a-z0-9][-a-z0-9]*\.[a-z]{2,}(/|$)"


def _generic(s: Column) -> Column:
    return s.isNull() | (F.length(s) == 0) | F.lower(s).isin(*GENERIC_TITLES) | s.rlike(CAREERS_SITE_PATTERN)


def _url_like(s: Column) -> Column:
    low = F.lower(s)
    return (
        low.startswith("http://") | low.startswith("https://") | low.startswith("www.")
        | s.rlike(URL_IN_TITLE_PATTERN)
        | low.rlike(BARE_DOMAIN_PATTERN)
    )


def is_generic_title(title: Column) -> Column:
    """Blank, a board name, or a careers-site label."""
    return F.coalesce(let(strip(title), _generic), F.lit(True))


def looks_like_url(title: Column) -> Column:
    return let(strip(title), _url_like)


def clean_title(title: Column, mode: str = "display") -> Column:
    """Trimmed title, or NULL when it is not a real job title.

    ``display`` also rejects 'nan' and URL-like titles; ``card`` also rejects
    titles shorter than three characters.
    """
    if mode not in ("display", "card"):
        raise ValueError(f"unknown title mode: {mode}")

    def keep(s: Column) -> Column:
        rejected = _generic(s)
        if mode == "display":
            rejected = rejected | (F.lower(s) == "nan") | _url_like(s)
        else:
            rejected = rejected | (F.length(s) < 3)
        return F.when(~rejected, s)
    return F.when(title.isNotNull(), let(strip(title), keep))
