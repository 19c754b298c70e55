"""URL slugs.

``slugify`` folds Romanian letters, decomposes (NFKD) and drops combining marks, lower-cases,
turns every run of other characters into '-', trims dashes and cuts to 80 characters. Spark
has no Unicode normalisation function, so this one string helper runs as a vectorised
pandas UDF; the uniqueness work around it is plain Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcart.functions.text import col_

# Romanian letters folded before decomposition (comma-below and cedilla forms alike).
ROMANIAN_FOLD = str.maketrans("ăâîșşțţĂÂÎȘŞȚŢ", "aaissttAAISSTT")
SLUG_MAX = 80
_NON_SLUG = re.compile(r"[^a-z0-9]+")


def slugify_text(text: str | None, fallback: str = "produs") -> str | None:
    """Plain-Python slug of one string (used inside the UDF and by tests)."""
    if text is None:
        return None
    s = text.translate(ROMANIAN_FOLD)
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    s = _NON_SLUG.sub("-", s.lower()).strip("-")[:SLUG_MAX]
    return s or fallback


def _make_udf(fallback: str):
    @F.pandas_udf("string")
    def _slugify(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: slugify_text(t, fallback), na_action="ignore")

    return _slugify


_UDFS: dict[str, object] = {}


def slugify(c, fallback: str = "produs") -> Column:
    """Slug of a text column; an empty result becomes ``fallback`` ('produs', 'categorie', 'tip')."""
    if fallback not in _UDFS:
        _UDFS[fallback] = _make_udf(fallback)
    return _UDFS[fallback](col_(c))


def slug_root(c) -> Column:
    """A slug without its trailing '-<digits>' groups: every candidate base, base-2, ...
    of a slug, and every slug that could collide with one, shares this root."""
    return F.regexp_replace(col_(c), r"(-[0-9]+)+$", "")
