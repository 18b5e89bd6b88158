"""Surrogate keys and row digests.

Surrogate ids are hashes of the natural key rather than numbers from a global sort,
so every executor computes them independently, the same key always gets the same
id (in every table and on every rerun) and no single task ever sees all keys.
Uniqueness is verified after each load by :func:`starmart.operators.warehouse.check_unique_ids`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_BITS = 60  # surrogate ids of dimension keys lie in [0, 2**60)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_fields(*cols: str | Column) -> Column:
    """An unambiguous text encoding of several values.

    Each value is written as ``<length>:<text>`` and NULL as ``~``, so ``("ab", "c")``
    and ``("a", "bc")`` differ, as do NULL and "".
    """
    pieces = []
    for c in cols:
        s = _col(c).cast("string")
        pieces.append(F.when(s.isNull(), F.lit("~")).otherwise(
            F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws("|", *pieces)


def surrogate_id(*cols: str | Column, kind: str = "", bits: int = ID_BITS) -> Column:
    """A ``bits``-bit id of a natural key (non-negative below 64); NULL when every key part is NULL.

    ``kind`` separates key spaces, so a genre and a country with the same text get
    unrelated ids. Key spaces with very many keys (credits) use all 64 bits, which
    makes a collision 16 times less likely than at 60 bits.
    """
    cols = [_col(c) for c in cols]
    h = F.xxhash64(F.lit(kind), encode_fields(*cols))
    any_value = cols[0].isNotNull()
    for c in cols[1:]:
        any_value = any_value | c.isNotNull()
    if bits >= 64:
        return F.when(any_value, h)
    return F.when(any_value, h.bitwiseAND(F.lit((1 << bits) - 1)))


def row_digest(*cols: str | Column) -> Column:
    """A 64-bit digest of a row as ``decimal(20,0)``.

    ``xxhash64`` chains the typed column values in order, so column boundaries are
    part of the hash; each value is preceded by a NULL flag because the hash skips
    NULLs. No text is built per row.
    """
    parts = []
    for c in cols:
        c = _col(c)
        parts += [c.isNull(), c]
    return F.xxhash64(*parts).cast("decimal(20,0)")
