"""Equi-joins whose keys may be null on purpose.

The numeric site key (:data:`airmon.functions.codes.SITE_KEY_COLUMNS`) is a
pair of columns of which one is always null, so a plain equi-join on it would
match nothing.  Null-safe equality (``<=>``) still plans as a hash or sort-merge
join on the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   null_safe: list[str] | None = None) -> DataFrame:
    """Join on ``keys``; one copy of each key, taken from ``left``.

    Keys in ``null_safe`` (all keys by default) match null to null; the others
    compare with plain equality, so a null never matches.  ``how`` is ``inner``
    or ``left``, the joins for which the left keys are the result's keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")
    safe = set(keys if null_safe is None else null_safe)
    cond = [F.col(f"_lhs.`{k}`").eqNullSafe(F.col(f"_rhs.`{k}`")) if k in safe
            else F.col(f"_lhs.`{k}`") == F.col(f"_rhs.`{k}`") for k in keys]
    return lhs.join(rhs, cond, how).select(
        *[F.col(f"_lhs.`{c}`") for c in left.columns],
        *[F.col(f"_rhs.`{c}`") for c in right.columns if c not in keys])
