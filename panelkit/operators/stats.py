"""Correlation and least-squares fits from mergeable moments.

Every statistic is an aggregation of co-moments (``covar_pop``/``var_pop``,
which Spark merges across partitions), so a fit over any number of rows is
one pass with a partial step before the shuffle; no rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType



def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(DoubleType())


def pearson_aggs(a: Column | str, b: Column | str, prefix: str) -> list[Column]:
    """Aggregates for the correlation of ``a`` and ``b`` over rows where both are present."""
    x, y = _d(a), _d(b)
    both = x.isNotNull() & y.isNotNull()
    return [
        F.count_if(both).alias(f"{prefix}n"),
        F.covar_pop(F.when(both, x), F.when(both, y)).alias(f"{prefix}cov"),
        F.var_pop(F.when(both, x)).alias(f"{prefix}vx"),
        F.var_pop(F.when(both, y)).alias(f"{prefix}vy"),
    ]


def pearson_from(prefix: str) -> Column:
    """Correlation from :func:`pearson_aggs` columns; NULL if n < 2 or a variance is 0."""
    n, cov, vx, vy = (F.col(f"{prefix}{s}") for s in ("n", "cov", "vx", "vy"))
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    r = cov / F.sqrt(vx * vy)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pair_moments_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    fields = [*df.select(*keys).schema.fields, StructField("ia", IntegerType()), StructField("ib", IntegerType())]
    fields.append(StructField("n", LongType()))
    fields += [StructField(f, DoubleType()) for f in ("mx", "my", "m2x", "m2y", "cxy", "lox", "hix", "loy", "hiy")]
    return StructType(fields)


def correlation_pairs(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair (a before b), per key group, over rows where both are present.

    Each task reduces its rows to co-moment matrices per key group with
    matrix products (numpy on Arrow batches): for columns ``i`` and ``j``,
    the count of rows where both are present, the mean and centred sum of
    squares of ``i`` over those rows, the centred cross product, and the
    minimum and maximum (an exact test for zero variance).  Batches are
    merged in the task with the parallel-variance update, so a task emits one
    row per pair and group.  Tasks are merged by Spark in two small
    steps: a window gives each pair's pooled mean, then one aggregation
    sums the centred moments around it.
    Nothing scales with rows beyond the single scan, and a group holding most
    rows is spread over all tasks.
    """
    names = list(columns)
    key_names = list(keys)
    width = len(names)
    schema = _pair_moments_schema(df, keys)

    # Defined here so that it is shipped to the workers by value.
    def task_moments(batches):
        import numpy as np
        import pandas as pd

        def batch_state(x: np.ndarray):
            present = ~np.isnan(x)
            mask = present.astype(np.float64)
            first = np.where(present.any(axis=0), x[present.argmax(axis=0), np.arange(width)], 0.0)
            d = np.where(present, x - first, 0.0)
            n = mask.T @ mask
            s1 = d.T @ mask
            s2 = (d * d).T @ mask
            cross = d.T @ d
            safe = np.where(n > 0, n, 1.0)
            mean = np.where(n > 0, first[:, None] + s1 / safe, 0.0)
            m2 = np.where(n > 0, s2 - s1 * s1 / safe, 0.0)
            c = np.where(n > 0, cross - s1 * s1.T / safe, 0.0)
            lo = np.empty((width, width))
            hi = np.empty((width, width))
            for j in range(width):
                both = present & present[:, [j]]
                lo[:, j] = np.where(both, x, np.inf).min(axis=0)
                hi[:, j] = np.where(both, x, -np.inf).max(axis=0)
            return [n, mean, m2, c, lo, hi]

        def merge(a, b):
            n1, mean1, m21, c1, lo1, hi1 = a
            n2, mean2, m22, c2, lo2, hi2 = b
            n = n1 + n2
            safe = np.where(n > 0, n, 1.0)
            delta = mean2 - mean1
            w = n1 * n2 / safe
            mean = mean1 + delta * n2 / safe
            return [n, mean, m21 + m22 + delta * delta * w, c1 + c2 + delta * delta.T * w, np.minimum(lo1, lo2), np.maximum(hi1, hi2)]

        states = {}
        for pdf in batches:
            for key, group in pdf.groupby(key_names, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if isinstance(k, float) and np.isnan(k) else k for k in key)
                x = group[names].to_numpy(dtype=np.float64, na_value=np.nan)
                st = batch_state(x)
                states[key] = merge(states[key], st) if key in states else st
        ia, ib = np.triu_indices(width, 1)
        for key, (n, mean, m2, c, lo, hi) in states.items():
            out = {k: [v] * len(ia) for k, v in zip(key_names, key)}
            out.update(
                ia=ia.astype(np.int32), ib=ib.astype(np.int32), n=n[ia, ib].round().astype(np.int64),
                mx=mean[ia, ib], my=mean[ib, ia], m2x=m2[ia, ib], m2y=m2[ib, ia], cxy=c[ia, ib],
                lox=lo[ia, ib], hix=hi[ia, ib], loy=lo[ib, ia], hiy=hi[ib, ia],
            )
            yield pd.DataFrame(out)

    values = df.select(*keys, *[_d(c).alias(c) for c in names])
    part = values.mapInPandas(task_moments, schema)
    pair = [*keys, "ia", "ib"]
    # The pooled means come from a window over each pair's task rows (one per
    # task that saw the group), so the task step runs once and the final
    # aggregation reuses the window's partitioning.
    w = Window.partitionBy(*pair)
    with_pool = part.select(
        "*",
        F.try_divide(F.sum(F.col("n") * F.col("mx")).over(w), F.sum("n").over(w)).alias("pool_x"),
        F.try_divide(F.sum(F.col("n") * F.col("my")).over(w), F.sum("n").over(w)).alias("pool_y"),
    )
    dx = F.col("mx") - F.col("pool_x")
    dy = F.col("my") - F.col("pool_y")
    live = F.col("n") > 0
    joined = with_pool.groupBy(*pair).agg(
        F.sum("n").alias("total"),
        F.sum(F.when(live, F.col("m2x") + F.col("n") * dx * dx).otherwise(0.0)).alias("sxx"),
        F.sum(F.when(live, F.col("m2y") + F.col("n") * dy * dy).otherwise(0.0)).alias("syy"),
        F.sum(F.when(live, F.col("cxy") + F.col("n") * dx * dy).otherwise(0.0)).alias("sxy"),
        F.min("lox").alias("lox"),
        F.max("hix").alias("hix"),
        F.min("loy").alias("loy"),
        F.max("hiy").alias("hiy"),
    )
    varies = (F.col("total") >= 2) & (F.col("lox") < F.col("hix")) & (F.col("loy") < F.col("hiy"))
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    label = F.array(*[F.lit(c) for c in names])
    return joined.select(
        *keys,
        F.element_at(label, F.col("ia") + 1).alias("indicator_a"),
        F.element_at(label, F.col("ib") + 1).alias("indicator_b"),
        F.col("total").cast("bigint").alias("n"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"),
    )


def least_squares_2(df: DataFrame, keys: Sequence[str], y: Column, x1: Column, x2: Column, names: tuple[str, str]) -> DataFrame:
    """Ordinary least squares ``y = b0 + b1*x1 + b2*x2`` per key group.

    Solved from centred co-moments (better conditioned than raw sums).  The
    coefficients are NULL when the fit is not unique (fewer than 3 rows or
    collinear regressors).
    """
    yy, a, b = _d(y), _d(x1), _d(x2)
    per = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yy).alias("my"),
        F.avg(a).alias("m1"),
        F.avg(b).alias("m2"),
        F.var_pop(a).alias("v11"),
        F.var_pop(b).alias("v22"),
        F.covar_pop(a, b).alias("v12"),
        F.covar_pop(a, yy).alias("c1y"),
        F.covar_pop(b, yy).alias("c2y"),
        F.var_pop(yy).alias("vyy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    # Singular when the determinant vanishes relative to the variances' product.
    unique = (F.col("n") >= 3) & (F.col("v11") > 0) & (F.col("v22") > 0) & (det > F.lit(1e-12) * F.col("v11") * F.col("v22"))
    b1 = (F.col("c1y") * F.col("v22") - F.col("c2y") * F.col("v12")) / det
    b2 = (F.col("c2y") * F.col("v11") - F.col("c1y") * F.col("v12")) / det
    solved = per.select(
        *keys,
        "n",
        "my",
        "m1",
        "m2",
        "c1y",
        "c2y",
        "vyy",
        F.when(unique, b1).alias("b1"),
        F.when(unique, b2).alias("b2"),
    )
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    r2 = F.when(F.col("vyy") > 0, explained / F.col("vyy"))
    return solved.select(
        *keys,
        "n",
        b0.alias("intercept"),
        F.col("b1").alias(names[0]),
        F.col("b2").alias(names[1]),
        r2.alias("r_squared"),
    )
