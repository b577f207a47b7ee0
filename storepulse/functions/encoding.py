"""Repair of UTF-8 text that was decoded as Latin-1 or cp1252 ("mojibake")."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import let

# Characters that count as Japanese/CJK text: CJK symbols and punctuation,
# kana, CJK ideographs (incl. extension A), Hangul syllables, full-width forms.
CJK_PATTERN = r"[\x{3000}-\x{303f}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{ac00}-\x{d7af}\x{ff00}-\x{ffef}]"

# cp1252 puts printable characters where Latin-1 has C1 controls (0x80-0x9F).
# Mapping them back lets a Latin-1 encode stand for a cp1252 one.
_CP1252_HIGH = [(bytes([b]).decode("cp1252"), chr(b)) for b in range(0x80, 0xA0)
                if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]
_CP1252_FROM = "".join(c for c, _ in _CP1252_HIGH)
_CP1252_TO = "".join(b for _, b in _CP1252_HIGH)


def cjk_count(col: Column) -> Column:
    return F.regexp_count(col, F.lit(CJK_PATTERN))


def repair_text(col: Column) -> Column:
    """Undo a Latin-1/cp1252 misreading when that yields at least two more-CJK characters.

    The repair is accepted only if one of the two codecs can encode the whole text, the
    bytes are valid UTF-8, and the result has at least two CJK characters and
    more than the original. Otherwise the value is returned unchanged.
    """
    def attempt(s: Column) -> Column:
        t = F.translate(s, _CP1252_FROM, _CP1252_TO)
        # Only one of the codecs knows C1 controls, only the other the signs in their place.
        one_codec = (s == t) | ~s.rlike(r"[\x{80}-\x{9f}]")
        encodable = t.rlike(r"^[\x{0}-\x{ff}]*$") & one_codec
        return F.when(encodable, F.try_validate_utf8(F.encode(t, "ISO-8859-1").cast("string")))

    def choose(s: Column) -> Column:
        return let(attempt(s), lambda r: F.when(
            r.isNotNull() & (cjk_count(r) >= 2) & (cjk_count(r) > cjk_count(s)), r).otherwise(s))

    return F.when(col.rlike(r"[\x{80}-\x{ff}]"), let(col, choose)).otherwise(col)
