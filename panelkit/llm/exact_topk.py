"""Exact top-k search by the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialised
from panelkit.llm.vector_blocks import searched, usable


def threshold_search(query: np.ndarray, own: int, ids: np.ndarray, points: np.ndarray, order: np.ndarray, k: int, first: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products with ``query``, ties to the smaller id.

    ``order[:, d]`` sorts ``points`` by dimension ``d``.  All lists are read
    from the end that suits the query's sign, ever deeper; rows met are scored
    in full.  A row not met yet can't score more than the list values at the
    present depth would together, so reading stops when that bound is below
    the ``k``-th best score.
    """
    used = np.flatnonzero(query)
    lists = [order[:, d] if query[d] < 0 else order[::-1, d] for d in used]
    seen = ids == own
    scores = np.full(len(ids), -np.inf) if points.dtype == float else np.full(len(ids), np.iinfo(np.int64).min)
    met = np.zeros(len(ids), bool)
    depth, done = first, 0
    while True:
        depth = min(depth, len(ids))
        new = seen.copy()
        for x in lists:
            new[x[done:depth]] = True
        new = np.flatnonzero((new if len(used) and depth < len(ids) else np.ones(len(ids), bool)) & ~seen)
        scores[new] = points[new] @ query
        seen[new] = met[new] = True
        if depth == len(ids):
            break
        bound = sum(query[d] * points[x[depth - 1], d] for d, x in zip(used, lists))
        if met.sum() >= k and bound < np.partition(scores[met], -k)[-k]:
            break
        done, depth = depth, depth * 4
    at = np.flatnonzero(met)
    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
    return ids[at], scores[at]


def exact_top(vectors: DataFrame, asks: Column, k: int, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, the ``k`` other rows with the largest integer inner products.

    Components count as ``floor(scale * x)``.  Vectors and queries meet in
    blocks; each task sorts its block's dimensions and runs the threshold
    algorithm, and the best of all blocks are merged.  Ties go to the smaller
    id.

    Vectors that are null or hold null or non-finite components take no part,
    nor do null ids; zero vectors do.  Equal vectors under different ids are
    separate results.  With fewer than ``k`` candidates all are returned.
    """
    rows = vectors.withColumn("_asks", F.coalesce(asks, F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")
    held = materialised(usable(rows, id_column, vector_column, zero_too=True).select("id", whole))
    asked = held.join(rows.filter("_asks").select(F.col(id_column).cast("long").alias("_of")).distinct(), F.col("id") == F.col("_of"), "left_semi")

    def search(queries: np.ndarray, wanted: np.ndarray, ids: np.ndarray, points: np.ndarray) -> tuple[list, list, list]:
        if float(np.abs(points).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * points.shape[1] < 2**53:
            points, wanted = points.astype(float), wanted.astype(float)  # exact as well, and faster
        order = np.argsort(points, axis=0, kind="stable")
        out: tuple[list, list, list] = [], [], []
        for own, query in zip(queries.tolist(), wanted):
            near, score = threshold_search(query, own, ids, points, order, k)
            for x, y in zip(out, ([own] * len(near), near.tolist(), score.astype(np.int64).tolist())):
                x.extend(y)
        return out

    return searched(asked, held, [], k, search, "long")
