"""Searching all vectors for the best partners of many queries, in tiles.

Vectors are stored once in slots, the longest first. A slot meets a block of queries in one
task, a tile, which loads both but nothing else. Slots are searched in rounds, each of
``GROWTH`` times as many as all before. After a round every query knows its k-th best score
so far, so later tiles return few rows, whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed, stored

MOST_IN_TILE = 65_536  # queries, and vectors, that one task loads at once
LEAST_IN_SLOT = 4_096
GROWTH = 16
KEY = ["query_id", "query_hash"]
FOUND = "query_id long, query_hash long, win int, vec_id long, score long"


def usable(vectors: DataFrame, id_col: str, vec_col: str, label_col: str | None = None,
           ) -> DataFrame:
    """(vec_id, vec, label) of the rows with an id and finite components only; label may be null."""
    label = F.col(label_col) if label_col else F.lit(None)
    finite = F.forall("vec", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vec_col).alias("vec"),
                           label.cast("long").alias("label"))
            .filter(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & finite))


def integers(column: pa.ChunkedArray, scale: int, width: int = 0) -> np.ndarray:
    """One row of floor(scale * x) per vector, as whole doubles; short vectors end in zeros."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(np.floor(flat * scale), -2.0**62, 2.0**62)
    return out


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of whole numbers ``a`` and ``b``, held within a long.

    Doubles add whole numbers exactly below 2^53; longer vectors are multiplied as Python integers.
    """
    if not a.size or float((np.abs(a).max(0) * np.abs(b).max(0)).sum()) < 2.0**53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    total = [sum(int(x) * int(y) for x, y in zip(r, s, strict=True))
             for r, s in zip(a, b, strict=True)]
    return np.array([min(max(t, -2**63), 2**63 - 1) for t in total], np.int64)


def ranked(vectors: DataFrame, queries: int) -> DataFrame:
    """``vectors`` written in slots of descending length, as large as a block of queries."""
    size = max(LEAST_IN_SLOT, math.ceil(queries / max(1, math.ceil(queries / MOST_IN_TILE))))
    length = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return stored(vectors.withColumn("length", length)
                  .repartitionByRange(math.ceil(max(1, vectors.count()) / size),
                                      F.desc("length"), "vec_id")
                  .withColumn("slot", F.spark_partition_id()).drop("length"))


def search(queries: DataFrame, slots: DataFrame, k: int,
           scan: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """The ``k`` best rows that ``scan`` finds for each window of each query.

    ``queries`` has query_id, query_hash, vec and what else ``scan`` needs. ``scan`` gets a
    block of them, with ``floors``, and a slot, and returns ``FOUND`` rows, at most ``k`` for a
    window. ``floors`` lists the windows (win, floor) that have k rows already: only scores of at least
    the floor matter. The result has a ``rank`` from 1; higher scores come first, ties by smaller vec_id.
    """
    blocks = math.ceil(max(1, queries.count()) / MOST_IN_TILE)
    last = slots.agg(F.max("slot")).first()[0]
    order = Window.partitionBy(*KEY, "win").orderBy(F.desc("score"), "vec_id")
    queries = queries.withColumn("block", F.pmod(F.xxhash64(*KEY), F.lit(blocks)).cast("int"))
    found = queries.sparkSession.createDataFrame([], FOUND + ", rank int")
    start, end = 0, 1
    while last is not None and start <= last:
        floors = (found.filter(F.col("rank") == k).groupBy(*KEY)
                  .agg(F.collect_list(F.struct("win", F.col("score").alias("floor"))).alias("floors")))
        asked = (queries.join(floors, KEY, "left")
                 .withColumn("slot", F.explode(F.sequence(F.lit(start), F.lit(min(end - 1, last))))))
        offered = (slots.filter(F.col("slot").between(start, end - 1))
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        new = (asked.groupBy("block", "slot").cogroup(offered.groupBy("block", "slot"))
               .applyInArrow(scan, FOUND))
        found = checkpointed(found.drop("rank").union(new).withColumn("rank", F.row_number().over(order))
                             .filter(F.col("rank") <= k))
        start, end = end, end * GROWTH
    return found


def asking(vectors: DataFrame) -> DataFrame:
    """``vectors`` as queries. Equal rows ask once; rows that share only an id ask each for itself."""
    return (vectors.withColumn("query_hash", F.xxhash64("vec", "label"))
            .dropDuplicates(["vec_id", "query_hash"]).withColumnRenamed("vec_id", "query_id"))
