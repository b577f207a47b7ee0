"""Listing URLs: unwrap search redirects, complete protocol-relative links,
and recognise job links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import let, strip

# Query keys that carry the destination of a search redirect, in priority order.
REDIRECT_KEYS = ("url", "q")


def _percent_decode(col: Column, plus_is_space: bool) -> Column:
    """Percent-decode, leaving invalid escapes as they are.

    ``plus_is_space`` follows form decoding ('+' is a space); otherwise '+'
    stays literal. Bytes that do not form UTF-8 keep the undecoded text.
    """
    protected = F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25")
    if not plus_is_space:
        protected = F.replace(protected, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), col)


def is_redirect(col: Column) -> Column:
    """A search redirect starts with '/url?' or names both 'google.' and '/url?'."""
    low = F.lower(col)
    return col.startswith("/url?") | (low.contains("google.") & low.contains("/url?"))


def unwrap_redirect(href: Column) -> Column:
    """Destination of a search redirect, or the stripped input when none qualifies.

    Tries every 'url' value, then every 'q' value, each decoded as a form value
    and then percent-decoded once more; the first starting with http:// or
    https:// wins.
    """
    def unwrap(u: Column) -> Column:
        query = F.concat(F.lit("&"), F.regexp_extract(u, r"^[^?#]*\?([^#]*)", 1))
        values = F.concat(*[F.regexp_extract_all(query, F.lit(f"&{k}=([^&]*)"), 1) for k in REDIRECT_KEYS])
        decoded = F.transform(values, lambda v: _percent_decode(strip(_percent_decode(v, True)), False))
        target = F.get(F.filter(decoded, lambda d: d.startswith("http://") | d.startswith("https://")), 0)
        return F.when(is_redirect(u), F.coalesce(target, u)).otherwise(u)
    return let(strip(href), unwrap)


def resolve_listing_url(href: Column) -> Column:
    """Direct http(s) URL of a listing link, or NULL."""
    def finish(u: Column) -> Column:
        full = F.when(u.startswith("//"), F.concat(F.lit("https:"), u)).otherwise(u)
        return F.when(full.startswith("http://") | full.startswith("https://"), full)
    return let(unwrap_redirect(href), finish)


def url_path(col: Column) -> Column:
    """Path part of a URL: after scheme and host, before '?' or '#'."""
    return F.regexp_extract(col, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def is_job_link(href: Column) -> Column:
    """An apply link, or a link whose unwrapped path contains '/jobs/' (any case)."""
    def check(h: Column) -> Column:
        full = let(unwrap_redirect(h), lambda cand: F.when(cand.contains("://"), cand)
                   .otherwise(F.concat(F.lit("https://invalid.local"), cand)))
        return (F.length(h) > 0) & (F.lower(h).contains("google_jobs_apply") | F.lower(url_path(full)).contains("/jobs/"))
    return F.coalesce(let(strip(href), check), F.lit(False))
