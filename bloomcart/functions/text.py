"""Text expressions that keep the shop's browser-side string semantics on the JVM.

The shop's rules were written against JavaScript strings, so lengths are counted in
UTF-16 units and trimming removes the same white space as ``String.prototype.trim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by String.prototype.trim: ASCII space and controls, NBSP, the Zs block,
# line and paragraph separators and the byte-order mark.
JS_SPACE = r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_TRIM_RE = rf"^{JS_SPACE}+|{JS_SPACE}+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Trim like JavaScript: Spark's ``trim`` only strips spaces."""
    return F.regexp_replace(col_(c), _TRIM_RE, "")


NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c) -> Column:
    """Trimmed numeric text as a double, NULL for any other text. Spark's own cast also takes
    ``5d`` and ``NaN``."""
    text = js_trim(c)
    return F.when(text.rlike(NUMBER_RE), text.try_cast("double"))


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when the value is NULL or only white space."""
    t = js_trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c) -> Column:
    """True for NULL and for white space only."""
    return col_(c).isNull() | (js_trim(c) == "")


def utf16_len(c) -> Column:
    """Length in UTF-16 code units, as JavaScript counts it."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("int")


def utf16_prefix(c, n: int) -> Column:
    """First ``n`` UTF-16 units, as JavaScript's ``slice(0, n)``.

    A cut through a surrogate pair drops the lone high half, which no UTF-8 string can hold.
    """
    b = F.encode(col_(c), "UTF-16BE")
    last_unit_hi = F.hex(F.substring(b, 2 * n - 1, 1))
    split_pair = last_unit_hi.isin("D8", "D9", "DA", "DB")
    keep_bytes = F.when(split_pair, F.lit(2 * n - 2)).otherwise(F.lit(2 * n))
    return F.when(utf16_len(c) <= n, col_(c)).otherwise(
        F.decode(F.substring(b, F.lit(1), keep_bytes), "UTF-16BE"))


def words(c) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(r"[\p{L}\p{N}]+"), 0)


def like_escape_literal_backslash(q: str) -> str:
    """LIKE pattern text in which ``%`` and ``_`` stay wildcards and a backslash is literal."""
    return q.replace("\\", "\\\\")


def contains_like_ci(c, q: str) -> Column:
    """``c ILIKE '%' || q || '%'`` with wildcards in ``q`` kept and backslashes literal."""
    return col_(c).ilike("%" + like_escape_literal_backslash(q) + "%")


def uri_component(c) -> Column:
    """Percent-encode like ``encodeURIComponent``: keep letters, digits and - _ . ! ~ * ' ( )."""
    enc = F.url_encode(col_(c))
    for raw, fixed in (("+", "%20"), ("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        enc = F.replace(enc, F.lit(raw), F.lit(fixed))
    return enc


def utc_text(ts, pattern: str) -> Column:
    """A time as text in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), pattern)


def escape_xml(c) -> Column:
    """Escape the five XML special characters (ampersand first)."""
    out = col_(c)
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def escape_html(c) -> Column:
    """Escape text for HTML bodies and attribute values."""
    return escape_xml(c)
