"""Helpers shared by the corpus operators: lineage cuts, running totals, task input."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import shared_work_dir


def materialised(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the cluster's shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``.  A session that runs
    on this machine alone may do without; it gets a fresh temporary folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        alone = context.master.split("[")[0] == "local" and not df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-") if alone else shared_work_dir(df.sparkSession))
    return df.checkpoint()


def with_helper_columns(*helpers: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For an operator that adds ``helpers`` to its input while it works: columns named like them are called otherwise meanwhile."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(documents: DataFrame, *args: object, **options: object) -> DataFrame:
            given = {c: f"_given_{i}" for i, c in enumerate(documents.columns) if c in helpers}
            return operator(documents.withColumnsRenamed(given), *args, **options).withColumnsRenamed({v: k for k, v in given.items()})

        return run

    return wrap


def for_tasks(df: DataFrame, value: object) -> Callable[[], object]:
    """Send a model of bounded size to every executor once; tasks call the result to get it."""
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def running_total(df: DataFrame, by: Sequence[str], key: str, amount: Column, name: str, ties: Sequence[str] = ()) -> DataFrame:
    """Add the total of ``amount`` over the rows before each row, within ``by``, ordered by ``key``.

    ``key`` is an evenly spread 64-bit hash.  Its 12 top bits split every group
    into 4096 blocks: block totals are summed first, and each task then only
    orders single blocks, so a group holding most rows is no bottleneck.
    """
    df = df.withColumn("_amount", amount).withColumn("_block", F.shiftrightunsigned(key, 52))
    keys = [*by, "_block"]
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    blocks = blocks.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    same = [df[k].eqNullSafe(blocks[f"_of_{k}"]) for k in keys]
    # Hashes above 2^63 are negative; shifting the sign bit keeps their order inside a block, which has one sign.
    inside = Window.partitionBy(*keys).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(blocks, same).withColumn(name, F.col("_base") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    return out.drop("_amount", "_base", "_block", *(f"_of_{k}" for k in keys))


def pieces(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most_bytes`` in each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        array = batch.column(column)
        ends = np.cumsum([0 if n is None else n for n in pc.binary_length(array).to_pylist()])
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def packed_binary(data: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    """An Arrow binary column of consecutive cuts of ``data``; cut ``i`` has ``counts[i]`` items of ``width`` bytes."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts * width, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())])


def binary_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of an Arrow binary column without nulls, and the length of each value."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    wide = pa.types.is_large_binary(array.type)
    offsets = np.frombuffer(array.buffers()[1], np.int64 if wide else np.int32)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, np.diff(offsets).astype(np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser); equal values stay equal."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` and links ``left[i]-right[i]``, the smallest node each one reaches."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(root, up := root[root]):
            root = up
