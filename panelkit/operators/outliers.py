"""Rows that are unusual over all columns together, measured from the core of usual ones.

The core is the set of ``share`` of the rows whose covariance matrix has the
smallest determinant.  Concentration finds it: take the rows nearest to a
mean by a covariance, compute both again from these rows, and repeat; the
determinant never rises.  Task functions are nested, so they ship by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.standings import nth_smallest, standings
from panelkit.session import checkpointed

#: Most rows of the sample on which starts are compared; concentration then runs over all rows.
SAMPLE = 5000
#: Random starts, and how many of the best are followed to their end.
STARTS = 500
KEPT = 4
#: Concentration over all rows ends when the determinant's logarithm falls by less.
SETTLED = 1e-4


def _moments(rows: DataFrame, vector: str, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, mean and covariance (divisor: that number); each task sends one row per sum."""

    def sums(batches):
        import numpy as np
        import pandas as pd

        total = np.zeros((width + 1, width + 1))
        for pdf in batches:
            if len(pdf):
                x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
                total += x.T @ x
        yield pd.DataFrame({"place": range(total.size), "v": total.ravel()})

    parts = rows.select(F.col(vector).alias("x")).mapInPandas(sums, "place int, v double")
    found = sorted(parts.groupBy("place").agg(F.sum("v")).collect())
    total = np.array([v for _, v in found]).reshape(width + 1, width + 1) if found else np.zeros((width + 1, width + 1))
    n = total[0, 0]
    mean = total[0, 1:] / max(n, 1)
    return round(n), mean, total[1:, 1:] / max(n, 1) - np.outer(mean, mean)


def _best_start(sample: np.ndarray, share: float, session) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the sample's best core; starts are spread over tasks."""
    starts, kept = STARTS, KEPT

    def search(batches):
        import numpy as np
        import pandas as pd

        n, width = sample.shape
        size = -int(-n * share // 1)
        ridge = 1e-9 * np.eye(width)

        def concentrated(rows):
            mean = sample[rows].mean(axis=0)
            apart = sample - mean
            spread = apart[rows].T @ apart[rows] / len(rows) + ridge
            far = ((apart @ np.linalg.inv(spread)) * apart).sum(axis=1)
            return np.argpartition(far, size - 1)[:size]

        def volume(rows):
            return np.linalg.slogdet(np.cov(sample[rows].T, bias=True).reshape(width, width) + ridge)[1]

        for pdf in batches:
            cores = []
            for seed in pdf["id"]:
                rows = np.random.default_rng(seed).permutation(n)[: min(n, width + 1)]
                for _ in range(3):
                    rows = concentrated(rows)
                cores.append((volume(rows), seed, rows))
            for before, seed, rows in sorted(cores, key=lambda c: c[:2])[:kept]:
                for _ in range(200):
                    rows = concentrated(rows)
                    now = volume(rows)
                    if now >= before - 1e-12:
                        break
                    before = now
                yield pd.DataFrame({"volume": [before], "seed": [seed], "core": [np.sort(rows)]})

    tried = session.range(0, starts, 1, 16).mapInPandas(search, "volume double, seed long, core array<long>")
    core = sample[tried.orderBy("volume", "seed").first()["core"]]
    return core.mean(axis=0), np.cov(core.T, bias=True).reshape(core.shape[1], core.shape[1])


def unusual_rows(rows: DataFrame, key: str, vector: str, share: float = 0.75) -> DataFrame:
    """``(key, in_core, distance, outlier_rank)``: how far every row lies from the core, the farthest first.

    Distance is Mahalanobis distance from the core's mean by its covariance.
    Starts are compared on a sample of at most ``SAMPLE`` rows, chosen by a
    hash of the key; the core itself is picked from all rows.  ``key`` is
    unique and vectors are finite.  Components that never vary are left out.
    If the core lies in a plane, distances across it are large but finite.
    """
    first = rows.select(F.size(vector).alias("n")).first()
    n, _, spread = _moments(rows, vector, first["n"] if first else 1)
    varying = np.flatnonzero(np.diag(spread) > 1e-9)
    if not len(varying):  # no rows, or all alike
        return rows.select(key, F.lit(True).alias("in_core"), F.lit(0.0).alias("distance"), F.lit(1).cast("long").alias("outlier_rank"))
    size = -int(-n * share // 1)
    points = checkpointed(rows.select(F.col(key).alias("key"), F.array(*[F.col(vector)[int(i)] for i in varying]).alias("x")))
    sample = np.array([r["x"] for r in points.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).collect()])
    mean, spread = _best_start(sample, share, rows.sparkSession)

    def measured(mean: np.ndarray, spread: np.ndarray) -> DataFrame:
        flat = np.linalg.eigvalsh(spread)[0] < 1e-9
        scale = np.linalg.inv(np.linalg.cholesky(spread + 1e-9 * flat * np.eye(len(spread)))).T

        @F.pandas_udf("double")
        def distance(vectors: pd.Series) -> pd.Series:
            import numpy as np
            import pandas as pd

            return pd.Series(np.sqrt((((np.stack(vectors.to_numpy()) - mean) @ scale) ** 2).sum(axis=1)) if len(vectors) else [], dtype="float64")

        return checkpointed(points.withColumn("distance", distance("x")))

    before = np.inf
    while True:
        far = measured(mean, spread)
        # Exactly ``size`` rows: of those at the limit, the smallest keys.
        limit = nth_smallest(far, "distance", size)
        level = far.where(F.col("distance") == limit)
        last = nth_smallest(level, "key", size - far.where(F.col("distance") < limit).count())
        inside = (F.col("distance") < limit) | ((F.col("distance") == limit) & (F.col("key") <= last))
        core = far.select("key", "x", inside.alias("in_core"))
        _, mean, spread = _moments(core.where("in_core"), "x", len(varying))
        volume = np.linalg.slogdet(spread + 1e-9 * np.eye(len(spread)))[1]
        if volume > before - SETTLED:
            break
        before = volume
    marked = measured(mean, spread).join(core.select("key", "in_core"), "key")
    return marked.join(standings(marked.select("distance"), [], "distance"), "distance").select(
        F.col("key").alias(key), "in_core", "distance", (F.col("ahead") + 1).alias("outlier_rank")
    )
