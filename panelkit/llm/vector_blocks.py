"""Scoring a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a block, for vectors and for queries.
BLOCK = 1 << 14


def usable(vectors: DataFrame, id_column: str, vector_column: str, zero_too: bool) -> DataFrame:
    """``(id, vector)``, without vectors that are null or hold null or non-finite components.

    Vectors must have the commonest length to be compared at all; others take
    no part, nor do zero vectors unless ``zero_too``.
    """
    x = F.col(vector_column).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    found = vectors.select(F.col(id_column).cast("long").alias("id"), x.alias("vector")).filter(F.col(id_column).isNotNull() & (F.size(x) > 0) & ~odd)
    if not zero_too:
        found = found.filter(F.exists("vector", lambda v: v != 0))
    length = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("vector") == (length["n"] if length else 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a matrix."""
    return np.array([np.asarray(x.values) for chunk in column.chunks for x in chunk])


def best_of(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the ``k`` best columns of each row; ties go to the smaller id, minus infinity is left out."""
    least = np.partition(scores, -k, axis=1)[:, -k][:, None] if scores.shape[1] > k else -np.inf
    row, column = np.nonzero((scores >= least) & (scores != -np.inf))
    value = scores[row, column]
    order = np.lexsort((ids[column], -value, row))
    row, column, value = row[order], column[order], value[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return queries[row[rank < k]], ids[column[rank < k]], value[rank < k]


def searched(queries: DataFrame, vectors: DataFrame, cells: list[str], k: int, search: Callable, score_type: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each query among those that share a cell.

    ``search(query_ids, query_matrix, ids, matrix)`` returns query ids, vector
    ids and scores of one pair of blocks.  Cells are cut into blocks of
    ``BLOCK`` rows on average, so tasks stay small however large a cell is.
    """
    parts = lambda df: max(1, -(-(df.groupBy(*cells).count().agg(F.max("count")).first()[0] or 0) // BLOCK))
    query_parts, vector_parts = parts(queries), parts(vectors)
    own = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("_q", own(query_parts, "q")).withColumn("_v", every(vector_parts)).withColumn("_asks", F.lit(True))
    held = vectors.withColumn("_v", own(vector_parts, "v")).withColumn("_q", every(query_parts)).withColumn("_asks", F.lit(False))

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("_asks")
        q, v = table.filter(asks), table.filter(pc.invert(asks))
        found = search(np.asarray(q.column("id")), matrix(q.column("vector")), np.asarray(v.column("id")), matrix(v.column("vector"))) if q.num_rows and v.num_rows else ([], [], [])
        kind = pa.float64() if score_type == "double" else pa.int64()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], kind)})

    columns = [*cells, "_q", "_v", "_asks", "id", "vector"]
    pairs = asked.select(*columns).unionByName(held.select(*columns)).groupBy(*cells, "_q", "_v").applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    if cells:  # a pair can meet in several cells
        pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank: Column = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
