"""Finds credentials in text: known formats, and strings that compress badly beside sensitive names.

Known formats are assignments to secret-like names, access keys and long
hexadecimal strings. A further string is reported when a sensitive name comes
before it and it adds almost all of its bytes to the compressed size of its
surroundings, although the compressor is primed with common identifiers: words
and identifiers repeat something known, random keys don't.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from storepulse.llm.text import add_columns, quoted

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Rare words can be as new to the compressor as keys are, so strings of nothing but words in usual case are left out.
WORDING = re.compile(r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[+/_=-]++)++")
# A sensitive name within a few words before a string.
NAMED = re.compile(r"(?:key|token|secret|passw|pwd|auth|credential|bearer|private|signature)[^\n]{0,48}\Z", re.IGNORECASE | re.ASCII)
NAMED_WITHIN = 48 + len("credential")

# Names and idioms of source code, which keys don't resemble.
IDENTIFIERS = (b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 public static private protected class function "
               b"return import export default const string number boolean object array request response session user username "
               b"password secret token api_key access_key client_id client_secret private_key public_key authorization bearer "
               b"config settings environment production development localhost example https://www. http:// .com .org .json "
               b"index value result error message timeout version content-type application/json data name type list create "
               b"update delete get set add remove open close read write start stop begin end test_ _test _id _key _name _url")


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False)


def novelty(context: str, candidate: str) -> float:
    """Compressed bytes that a string adds to its context, as a share of its length.

    The identifiers come before the context, since very short texts are stored as they are.
    """
    before, whole = (IDENTIFIERS + text.encode() for text in (context, context + candidate))
    added = len(_compressor().compress(whole)) - len(_compressor().compress(before))
    return added / len(candidate)


def find_secrets(text: str, least_novelty: float = 0.85, context: int = 256) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in LONG.finditer(text):
        start, end = m.span()
        if WORDING.fullmatch(m[0]) or not NAMED.search(text, max(0, start - NAMED_WITHIN), start) or any(a < end and start < b for _, a, b in known):
            continue
        if novelty(text[max(0, start - context):start] + text[end:end + context], m[0]) >= least_novelty:
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets", keep: list[str] | None = None) -> DataFrame:
    """Add the secrets of each text as an array of (kind, start, end).

    A null or empty text has none. Rows stay as they are, repeated ones too; the
    whole text is searched.
    """
    return add_columns(df, text, f"{quoted(secrets)} array<struct<kind:string,start:int,end:int>>", lambda column: [
        pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in column.to_pylist()],
                 pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], keep)
