"""Districts compared over all their indicators at once: estimates of missing values, peers, types.

Rows enter as an array of doubles with NaN for values that aren't known.
What reaches Spark's driver are sums whose size depends on the number of
indicators only, and a bounded sample of rows for the cells of near ones.
Functions ship to the workers by value, so these don't need the package.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Added to each squared norm of the fit, so that few rows or equal columns still give one solution.
RIDGE = 1e-3

#: Rows from which the centres of cells are learnt.
SAMPLE = 1 << 17

#: Cells in which rows are summed up to compare starts of k-means.
SUMMED = 1024


def known(c: str | Column) -> Column:
    """True for a percentage: not NULL and from 0 to 100."""
    return F.coalesce(F.col(c).between(0, 100) if isinstance(c, str) else c.between(0, 100), F.lit(False))


def known_values(columns: Sequence[str]) -> Column:
    """The columns as doubles in one array, NaN where not known."""
    return F.array(*[F.when(known(c), F.col(c).cast("double")).otherwise(F.lit(float("nan"))) for c in columns])


def value_totals(df: DataFrame, columns: Sequence[str], by: str) -> dict[str, np.ndarray]:
    """Per value of ``by``: count, mean and standard deviation of the known values, one row each."""
    aggs = []
    for c in columns:
        x = F.when(known(c), F.col(c).cast("double"))
        aggs += [F.count(x), F.coalesce(F.avg(x), F.lit(0.0)), F.coalesce(F.stddev_pop(x), F.lit(0.0))]
    rows = df.groupBy(by).agg(F.array(*[a.cast("double") for a in aggs]).alias("t")).collect()
    return {r[by]: np.array(r["t"]).reshape(-1, 3).T for r in rows}


def estimated(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Add ``estimates``: for each column, what the row's other columns say about it.

    Within each value of ``by`` (a few, such as rounds), every column is fitted
    to the others by least squares, with unknown ones at their mean.  A known
    value has no part in its own estimate: its pull on the fit is taken out
    with its leverage.  Where no fit is possible the estimate is the mean of
    the column's other known values, and NULL if there are none.
    """
    width = len(columns)
    totals = value_totals(df, columns, by)
    ridge = RIDGE

    def moments(batches):
        import numpy as np
        import pandas as pd

        sums = {}
        for pdf in batches:
            for key, group in pdf.groupby("by", sort=False):
                x = np.stack(group["x"].to_numpy()) - totals[key][1]
                present = ~np.isnan(x)
                z = np.column_stack([np.ones(len(x)), np.where(present, x, 0.0)])
                part = np.stack([z[present[:, j]].T @ z[present[:, j]] for j in range(width)])
                sums[key] = sums[key] + part if key in sums else part
        for key, part in sums.items():
            yield pd.DataFrame({"by": key, "target": range(width), "m": [p.ravel() for p in part]})

    def merged(pdf):
        import pandas as pd

        return pd.DataFrame({"by": pdf["by"][:1], "target": pdf["target"][:1], "m": [pdf["m"].sum()]})

    schema = "by string, target int, m array<double>"
    rows = df.select(F.col(by).alias("by"), known_values(columns).alias("x"))
    sums = rows.mapInPandas(moments, schema).groupBy("by", "target").applyInPandas(merged, schema).collect()
    inverses = {key: np.zeros((width, width + 1, width + 1)) for key in totals}
    slopes = {key: np.zeros((width, width + 1)) for key in totals}
    for by_value, target, m in sums:
        gram = np.array(m).reshape(width + 1, width + 1)
        others = [i for i in range(width + 1) if i != target + 1]
        if gram[0, 0]:
            penalty = np.diag([0.0] + [ridge * (1 + gram[i, i]) for i in others[1:]])
            inverse = np.linalg.inv(gram[np.ix_(others, others)] + penalty)
            inverses[by_value][target][np.ix_(others, others)] = inverse
            slopes[by_value][target][others] = inverse @ gram[others, target + 1]
    counts = sum((t[0] for t in totals.values()), np.zeros(width))
    amounts = sum((t[0] * t[1] for t in totals.values()), np.zeros(width))

    @F.pandas_udf("array<double>")
    def estimate(keys: pd.Series, values: pd.Series) -> pd.Series:
        import numpy as np
        import pandas as pd

        x_all, out = np.stack(values.to_numpy()), np.empty((len(values), width))
        for key in keys.unique():
            at = (keys == key).to_numpy()
            x, mean = x_all[at], totals[key][1]
            present = ~np.isnan(x)
            y = np.where(present, x - mean, 0.0)
            z = np.column_stack([np.ones(len(x)), y])
            fit = z @ slopes[key].T
            leverage = np.stack([((z @ a) * z).sum(axis=1) for a in inverses[key]], axis=1)
            usable = (totals[key][0] > 0) & (~present | (leverage < 1 - 1e-6))
            pull = np.where(present & usable, leverage, 0.0)
            rest = counts - present
            plain = np.where(rest > 0, (amounts - np.where(present, x, 0.0)) / np.maximum(rest, 1), np.nan)
            out[at] = np.clip(np.where(usable, mean + (fit - pull * y) / (1 - pull), plain), 0, 100)
        return pd.Series(list(out))

    return df.withColumn("estimates", estimate(F.col(by), known_values(columns)))


def standardised(df: DataFrame, columns: Sequence[str], name: str = "z") -> DataFrame:
    """Add the columns as one array, each minus its mean and divided by its deviation; 0 where not known."""
    totals = value_totals(df.withColumn("_all", F.lit("all")), columns, "_all").get("all", np.zeros((3, len(columns))))
    cells = [
        F.when(known(c), (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(dev))).otherwise(F.lit(0.0)) if dev > 1e-9 else F.lit(0.0)
        for c, (_, mean, dev) in zip(columns, totals.T)
    ]
    return df.withColumn(name, F.array(*cells))


def cell_centres(points: np.ndarray, cells: int) -> np.ndarray:
    """Centres of up to ``cells`` cells that hold about equally many of the ``points``; no two are equal."""
    centres = np.random.default_rng(1).permutation(np.unique(points, axis=0))[: max(cells, 1)]
    for _ in range(3):
        own = nearest_centres(points, centres, 1)[:, 0]
        sizes, sums = np.bincount(own, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """For each point the places of its ``n`` nearest centres, nearest first."""
    norms, out = (centres * centres).sum(axis=1), []
    for start in range(0, len(points), step := max(1, 4_000_000 // len(centres))):  # bounds the matrix of distances
        far = norms - 2 * points[start : start + step] @ centres.T
        near = np.argpartition(far, n - 1, axis=1)[:, :n]
        out.append(np.take_along_axis(near, np.take_along_axis(far, near, axis=1).argsort(axis=1, kind="stable"), axis=1))
    return np.concatenate(out)


def dealt_to_cells(rows: DataFrame, key: str, vector: str, block: int, orders: int) -> DataFrame:
    """Each row in the ``orders`` cells nearest to it: ``cell``, ``own`` (true in the nearest one), ``key``, ``x``.

    A cell is the neighbourhood of a centre, with about ``block`` rows of its
    own however large the table is.  Centres are learnt from up to about
    ``SAMPLE`` rows; every row is dealt.  Where very many rows are alike, a
    cell is cut at random into several, each with enough of them.
    """
    size = rows.count()
    points = [r[0] for r in rows.select(vector).sample(min(1.0, SAMPLE / max(size, 1)), 1).collect()]
    points = np.array(points or [[0.0]])
    centres = cell_centres(points, -(-size // block))
    share = np.bincount(nearest_centres(points, centres, 1)[:, 0], minlength=len(centres)) / len(points)
    cuts = np.maximum(1, np.ceil(share * size / (4 * block))).astype(np.int64)
    firsts, orders = np.cumsum(cuts) - cuts, min(orders, len(centres))

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series, draws: pd.Series) -> pd.Series:
        near = nearest_centres(np.stack(vectors.to_numpy()), centres, orders)
        return pd.Series(list((firsts[near] + draws.to_numpy()[:, None] % cuts[near]).astype(np.int32)))

    draw = F.xxhash64(key).bitwiseAND((1 << 62) - 1)
    dealt = rows.select(F.col(key).alias("key"), F.col(vector).alias("x"), F.posexplode(cells(vector, draw)).alias("order", "cell"))
    return dealt.select("cell", (F.col("order") == 0).alias("own"), "key", "x")


def nearest_rows(rows: DataFrame, key: str, vector: str, k: int, block: int = 4000, orders: int = 3) -> DataFrame:
    """For every row, ``k`` rows near it: ``key``, position, peer, distance.

    The table is cut into cells of about ``block`` rows.  A row is compared with
    all rows that have its cell among the ``orders`` cells nearest to them, so
    the rows compared with each one don't become more as the table grows.  Up
    to one block, the result is exact.
    """

    def compare(cell: pa.Table) -> pa.Table:
        x = np.asarray(cell.column("x").combine_chunks().flatten()).reshape(cell.num_rows, -1)
        keys, own = np.asarray(cell.column("key")), np.flatnonzero(np.asarray(cell.column("own")))
        norms, n = (x * x).sum(axis=1), min(k, len(x) - 1)
        found = [(keys[:0], np.zeros(0, np.int32), keys[:0], np.zeros(0))]
        step = max(1, 4_000_000 // len(x))  # bounds the matrix of distances
        for start in range(0, len(own) if n else 0, step):
            mine = own[start : start + step]
            far = norms - 2 * x[mine] @ x.T  # and the row's own norm, which changes no order
            far[np.arange(len(mine)), mine] = np.inf
            near = np.argpartition(far, n - 1, axis=1)[:, :n]
            exact = np.sqrt(((x[mine][:, None] - x[near]) ** 2).sum(axis=2))
            order = exact.argsort(axis=1)
            near, exact = np.take_along_axis(near, order, axis=1), np.take_along_axis(exact, order, axis=1)
            found.append((np.repeat(keys[mine], n), np.tile(np.arange(1, n + 1, dtype=np.int32), len(mine)), keys[near].ravel(), exact.ravel()))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["key", "position", "peer", "distance"])

    dealt = dealt_to_cells(rows, key, vector, block, orders)
    found = dealt.groupBy("cell").applyInArrow(compare, "key long, position int, peer long, distance double")
    return found.withColumnRenamed("key", key)


def centre_totals(rows: DataFrame, vector: str, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centre, how many rows are nearest to it, and their sum: one pass over all rows."""

    def run(batches):
        sizes, sums = np.zeros(len(centres)), np.zeros(centres.shape)
        for batch in batches:
            x = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1)
            own = nearest_centres(x, centres, 1)[:, 0] if len(x) else np.zeros(0, np.int64)
            sizes += np.bincount(own, minlength=len(centres))
            sums += np.stack([np.bincount(own, column, len(centres)) for column in x.T], axis=1) if len(x) else 0
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(np.column_stack([sizes, sums])[used]), pa.list_(pa.float64()))], ["place", "t"])

    found = rows.select(vector).mapInArrow(run, "place int, t array<double>")
    out = np.zeros((len(centres), centres.shape[1] + 1))
    for place, totals in found.groupBy("place").agg(F.array(*[F.sum(F.col("t")[i]) for i in range(out.shape[1])])).collect():
        out[place] = totals
    return out[:, 0], out[:, 1:]


def best_means(points: np.ndarray, weights: np.ndarray, k: int, starts: int) -> np.ndarray:
    """The ``k`` means with the smallest weighted sum of squares that k-means finds from several starts."""
    random, found = np.random.default_rng(1), []
    apart = lambda means: ((points[:, None] - means) ** 2).sum(axis=2)
    for _ in range(starts):
        means = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(means) < k:  # far points are likelier to be the next mean
            chance = weights * apart(means).min(axis=1)
            chance = chance if chance.sum() > 0 else weights
            means = np.concatenate([means, points[random.choice(len(points), 1, p=chance / chance.sum())]])
        for _ in range(200):
            own, before = apart(means).argmin(axis=1), means
            sizes = np.bincount(own, weights, k)
            sums = np.stack([np.bincount(own, weights * column, k) for column in points.T], axis=1)
            means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], means)
            if np.abs(means - before).max() < 1e-6:
                break
        found.append(((weights * apart(means).min(axis=1)).sum(), means))
    return min(found, key=lambda f: f[0])[1]


def typed_rows(rows: DataFrame, key: str, vector: str, types: int, starts: int = 20) -> DataFrame:
    """Sort rows into ``types`` groups by k-means: ``key``, type (1 is the largest), distance to the type's mean.

    All rows are first summed up in ``SUMMED`` small cells.  Several starts are
    compared on these sums, and the best one goes on over all rows until the
    means hardly move, so that more starts don't read the table more often.
    No rows give no types.
    """
    if rows.isEmpty():
        return rows.select(key, F.lit(0).alias("type"), F.lit(0.0).alias("distance"))
    points = [r[0] for r in rows.select(vector).sample(min(1.0, 16 * SUMMED / rows.count()), 1).collect()]
    sizes, sums = centre_totals(rows, vector, cell_centres(np.array(points or [rows.first()[vector]]), SUMMED))
    means = best_means(sums[sizes > 0] / sizes[sizes > 0, None], sizes[sizes > 0], types, starts)
    for _ in range(200):
        centres = means
        sizes, sums = centre_totals(rows, vector, centres)
        means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if np.sqrt(((means - centres) ** 2).sum(axis=1)).max() < 1e-3:
            break
    ranks = np.empty(types, np.int32)
    ranks[np.argsort(-sizes, kind="stable")] = np.arange(1, types + 1)

    @F.pandas_udf("type int, distance double")
    def typed(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy())
        own = nearest_centres(x, centres, 1)[:, 0]
        return pd.DataFrame({"type": ranks[own], "distance": np.sqrt(((x - means[own]) ** 2).sum(axis=1))})

    return rows.select(key, typed(vector).alias("found")).select(key, "found.type", "found.distance")
