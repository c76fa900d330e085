"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group of its own).

    The result has each key once, taken from the left side (the right side's
    for rows only the right side has, in outer joins).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    others = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        key_cols = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if how not in ("right", "right_outer") else F.col(f"__r_{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(k) for k in keys]
    return joined.select(*key_cols, *others)
