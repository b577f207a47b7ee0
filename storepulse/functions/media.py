"""Attribution of listings to job boards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import clean

# URL tokens and the job board they identify, tested in this order.
MEDIA_RULES = (
    ("baito.mynavi", "Mynavi Baito"),
    ("indeed", "Indeed"),
    ("baitoru", "Baitoru"),
    ("townwork", "Townwork"),
    ("froma", "FromA Navi"),
    ("recruit", "Recruit"),
    ("engage", "Engage"),
)
# Boards reported with their own flag in store results.
PRIORITY_BOARDS = ("Indeed", "Baitoru", "Mynavi Baito")


def media_from_url(url: Column) -> Column:
    s = F.lower(url)
    out = F.lit(None).cast("string")
    for token, name in reversed(MEDIA_RULES):
        out = F.when(s.contains(token), F.lit(name)).otherwise(out)
    return out


def attribute_media(url: Column, company: Column) -> Column:
    """Board named by the URL, else the listing's company (NULL if blank)."""
    return F.coalesce(media_from_url(url), clean(company))
