"""Text cleaning expressions for catalogued film names, company names and lists."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Name-cleaning patterns. Each references its input once, so chained cleaning steps
# stay linear in size after Catalyst inlines them.
# A name containing "(" and ending in ")": keep the text before the last space
# (trailing spaces removed), or nothing when there is no space.
_PAREN_SUFFIX = r"(?s)^(?=.*\(.*\)\z)(?:(.*?) +[^ ]*|[^ ]*)\z"
# A name ending in ", The" (any case): keep the text before the last space.
_TRAILING_THE = r"(?is)^(?=.*, the\z)(.*?) +[^ ]*\z"
# A name ending in a comma: "The " plus the name without that comma.
_TRAILING_COMMA = r"(?s)^(.*),\z"


def strip_suffix(c: str | Column) -> Column:
    """Drop one trailing parenthesised token: ``Harbor (II)`` becomes ``Harbor``.

    Applies to names that contain "(" and end in ")" with the "(" before it; only the
    last space-delimited token goes, so ``Harbor (Part Two)`` becomes ``Harbor (Part``
    and a name without a space becomes "".
    """
    return F.regexp_replace(_col(c), _PAREN_SUFFIX, "$1")


def move_article(c: str | Column) -> Column:
    """Move a trailing ", The" to the front and repair names ending in a comma.

    ``Harbor, The`` first loses its last token (giving ``Harbor,``); any name then
    ending in "," becomes "The " plus the name without that comma.
    """
    cut = F.regexp_replace(_col(c), _TRAILING_THE, "$1")
    return F.regexp_replace(cut, _TRAILING_COMMA, "The $1")


def standardize_title(c: str | Column) -> Column:
    """Full name cleaning: :func:`strip_suffix`, then :func:`move_article`."""
    return move_article(strip_suffix(c))


def clean_company(c: str | Column) -> Column:
    """Cut a company name before its first " [" and then before its first "- (".

    ``Acme - (presents) [us]`` becomes ``Acme``; trailing spaces are removed.
    """
    c = _col(c)
    return F.rtrim(F.substring_index(F.substring_index(c, " [", 1), "- (", 1))


def split_list(c: str | Column, trim: bool = False) -> Column:
    """Split a comma-separated list into an array; tokens keep their spaces unless ``trim``."""
    parts = F.split(_col(c), ",", -1)
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return parts


def full_name(last: str | Column, first: str | Column) -> Column:
    """``last, first``; NULL when either part is NULL."""
    return F.concat(_col(last), F.lit(", "), _col(first))


@pandas_udf(T.StringType())
def _nfkd_without_marks(s: pd.Series) -> pd.Series:
    # Spark has no Unicode normalization function; this Arrow-batched helper
    # decomposes each text (NFKD) and drops the marks (categories Mn, Mc, Me).
    def fold(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", v)
                       if not unicodedata.category(ch).startswith("M"))
    return s.map(fold, na_action="ignore")


def match_key(c: str | Column) -> Column:
    """A loose matching key: accents and punctuation removed, case folded, spaces collapsed.

    Unicode compatibility decomposition splits accented letters into a base letter
    and combining marks, which are dropped; anything that is not a letter or digit
    becomes a space; runs of spaces collapse and the ends are trimmed.
    """
    folded = F.lower(_nfkd_without_marks(_col(c)))
    return F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))
