"""Approximate nearest neighbours by shifted Hilbert curves over projected vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialised
from panelkit.llm.vector_blocks import best_of, matrix, searched, usable

#: Bits of a coordinate on the curve.
BITS = 15


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points ``(n, dimensions)`` on the Hilbert curve through their grid.

    Works on the transposed form of the index: from the top bit down, each
    coordinate reflects or swaps the lower bits of the first one, and a Gray
    decoding then gives the bits of the position.
    """
    x = points.T.astype(np.int64).copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(len(x)):
            high = (x[i] >> shift) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for shift in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> shift) & 1
    return key


def _curve_keys(vectors: np.ndarray, largest: float, asks: bool, curves: int, dimensions: int, seed: int) -> np.ndarray:
    """Keys ``(n, curves)`` of vectors on each curve.

    One more component gives all vectors the length of the largest, so that
    the nearest direction is the largest inner product; queries have 0 there.
    """
    length = np.linalg.norm(vectors, axis=1)
    rest = np.zeros(len(vectors)) if asks else np.sqrt(np.maximum(largest**2 - length**2, 0.0))
    unit = np.column_stack((vectors, rest)) / (length if asks else np.full(len(vectors), largest))[:, None]
    random = np.random.default_rng(seed)
    # Directions at right angles to one another see different parts of a vector.
    axes = np.concatenate([np.linalg.qr(random.normal(size=(unit.shape[1],) * 2))[0] for _ in range(-(-curves * dimensions // unit.shape[1]))], axis=1)
    shifts = random.random((curves, dimensions))
    normal = np.array([0.5 * (1 + erf(x / 2**0.5)) for x in np.linspace(-5, 5, 2001)])
    keys = []
    for c in range(curves):
        # Projections are nearly normal; their distribution function spreads them evenly over the grid.
        even = np.interp(unit @ axes[:, c * dimensions : (c + 1) * dimensions] * unit.shape[1] ** 0.5, np.linspace(-5, 5, 2001), normal)
        keys.append(hilbert_keys(np.minimum((even + shifts[c]) / 2 * (1 << BITS), (1 << BITS) - 1)))
    return np.column_stack(keys)


def nearest(vectors: DataFrame, asks: Column, k: int, curves: int = 6, windows: int = 8, dimensions: int = 2, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, ``k`` other rows with large inner products.

    Vectors are projected to a few dimensions and ordered along several
    Hilbert curves, each with its own projection and shift.  Every curve is
    cut at quantiles of its keys into ``windows`` windows, and a query is
    compared with the vectors in its own window and the two beside it, on all
    curves.  Scores are exact inner products in double precision; ties go to
    the smaller id.  More curves or fewer windows find more of the true
    neighbours and cost more.  A query that meets too few vectors this way, as
    in small tables, is compared with all.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do null ids; a query with such a vector has no rows.  Equal
    vectors under different ids are separate results.
    """
    rows = vectors.withColumn("_asks", F.coalesce(asks, F.lit(False)))
    good = usable(rows, id_column, vector_column, zero_too=False)
    asking = F.col("asks")
    marked = good.join(rows.filter("_asks").select(F.col(id_column).cast("long").alias("_of")).distinct(), F.col("id") == F.col("_of"), "left").select("id", "vector", F.col("_of").isNotNull().alias("asks"))
    largest = good.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)))).first()[0] or 1.0

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(pa.chunked_array([batch.column("vector")]))
            held = _curve_keys(points, largest, False, curves, dimensions, seed)
            asked = _curve_keys(points, largest, True, curves, dimensions, seed)
            lists = [pa.array(list(x), pa.list_(pa.int64())) for x in (held, asked)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), batch.column("asks"), *lists], ["id", "vector", "asks", "held", "asked"])

    keys = materialised(marked.mapInArrow(keyed, "id long, vector array<double>, asks boolean, held array<long>, asked array<long>"))
    # At most curves x windows numbers reach the driver.
    cuts = keys.agg(*(F.percentile_approx(F.col("held")[c], [i / windows for i in range(1, windows)], 10_000) for c in range(curves))).first()
    window = lambda column, c: F.size(F.filter(F.array(*(F.lit(x) for x in cuts[c] or [])), lambda cut: cut < F.col(column)[c]))
    each = lambda column: F.explode(F.array(*(F.struct(F.lit(c).alias("curve"), window(column, c).alias("window")) for c in range(curves)))).alias("place")
    held = keys.select("id", "vector", each("held")).select("id", "vector", "place.curve", "place.window")
    beside = F.explode(F.sequence(F.col("place.window") - 1, F.col("place.window") + 1)).alias("window")
    asked = keys.filter(asking).select("id", "vector", each("asked")).select("id", "vector", "place.curve", beside)

    def search(queries: np.ndarray, wanted: np.ndarray, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
        found = []
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            scores = wanted[start : start + 256] @ points.T
            scores[some[:, None] == ids] = -np.inf
            found.append(best_of(scores, some, ids, k))
        return tuple(np.concatenate(x) for x in zip(*found))

    found = materialised(searched(asked, held, ["curve", "window"], k, search, "double"))
    most = min(k, keys.count() - 1)
    full = found.groupBy("query_id").count().filter(F.col("count") >= most).select("query_id")
    everywhere = keys.withColumn("window", F.lit(0))
    short = everywhere.filter(asking).join(full, F.col("id") == F.col("query_id"), "left_anti").select("id", "vector", "window")
    if most < 1 or short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(searched(short, everywhere.select("id", "vector", "window"), ["window"], k, search, "double"))
