"""Store-name and location rules used to build search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import clean, let, strip

# Brand tokens (found in the lower-cased store name) and their Japanese alias, in order.
BRAND_ALIASES = (
    ("familymart", "ファミリーマート"),
    ("lawson", "ローソン"),
    ("seven-eleven", "セブンイレブン"),
    ("7-eleven", "セブンイレブン"),
    ("mcdonald", "マクドナルド"),
)


def brand_alias(store_name: Column) -> Column:
    """Japanese alias of the first brand token in the store name, or NULL."""
    s = F.lower(strip(store_name))
    out = F.lit(None).cast("string")
    for token, alias in reversed(BRAND_ALIASES):
        out = F.when(s.contains(token), F.lit(alias)).otherwise(out)
    return out


def search_location(city: Column) -> Column:
    """Romanised 'X City ... Ward' or 'X Ward' rewritten to 'X, Japan'.

    Anything else (including Japanese text) is returned trimmed.
    """
    def rewrite(s: Column) -> Column:
        had_ward = s.rlike(r"(?iU)\bward\s*$")
        work = F.when(had_ward, strip(F.regexp_replace(s, r"(?iU)\s*,?\s*ward\s*$", ""))).otherwise(s)
        return let(work, lambda w: let(strip(F.regexp_extract(w, r"(?iU)^(.+?)\s+city\s+.+$", 1)), lambda metro: (
            F.when(F.length(metro) > 0, F.concat(metro, F.lit(", Japan")))
            .when(had_ward & (F.length(w) > 0), F.concat(w, F.lit(", Japan")))
            .otherwise(w))))
    return F.when(clean(city).isNotNull(), let(clean(city), rewrite))


def cut(col: Column, limit) -> Column:
    """First ``limit`` characters (code points), stripped."""
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    return strip(col.substr(F.lit(1), lim))
