"""White-space handling shared by every operator."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (incl. U+3000) plus the ASCII separators U+001C..U+001F
# that Python's str.strip also removes; Spark's trim only removes spaces.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip(col: Column) -> Column:
    """Remove white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean(col: Column) -> Column:
    """Strip white space; an empty result becomes NULL."""
    s = strip(col)
    return F.when(F.length(s) > 0, s)


def clean_not_nan(col: Column) -> Column:
    """Like ``clean`` but the text 'nan' in any case also counts as missing."""
    s = clean(col)
    return F.when(F.lower(s) != F.lit("nan"), s)


def collapse_spaces(col: Column) -> Column:
    """Collapse runs of white space to one space and strip the ends."""
    return strip(F.regexp_replace(col, r"(?U)\s+", " "))


def first_non_empty(*cols: Column) -> Column:
    """First argument that is neither NULL nor blank, already cleaned."""
    return F.coalesce(*[clean(c) for c in cols])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Rules that test one derived value many times (a repaired, lower-cased
    text against nine patterns) would otherwise copy the derivation into
    every test and grow the plan multiplicatively.
    """
    return F.get(F.transform(F.array(value), body), 0)
