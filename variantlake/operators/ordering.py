"""Dense row numbers over a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are grouped into buckets whose order agrees with the global
order (for example ``line_no div 2^20``); per-bucket counts are small, their
running sum gives each bucket's offset, and rows are numbered inside their
bucket only. Each step is an ordinary distributed aggregate, join or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

DEFAULT_BUCKET = 1 << 20


def dense_index(df: DataFrame, order: list[Column | str], buckets: list[Column],
                out: str = "idx", start: int = 0) -> DataFrame:
    """Add ``out``: ``start``-based position of each row in ``order``.

    ``buckets`` must be non-decreasing along ``order``; ties in ``order`` are
    broken arbitrarily, so give a unique order for a deterministic index.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    bnames = [f"_b{i}" for i in range(len(buckets))]
    tagged = df.withColumns({n: b for n, b in zip(bnames, buckets)})
    counts = tagged.groupBy(*bnames).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*bnames).orderBy(*order_cols)
    offsets = offsets.select(*[F.col(n).alias("_o" + n) for n in bnames], "_off")
    cond = [F.col(n).eqNullSafe(F.col("_o" + n)) for n in bnames]
    return (tagged.join(offsets, cond)
            .withColumn(out, F.col("_off") + F.row_number().over(inner) - 1 + start)
            .drop("_off", *bnames, *["_o" + n for n in bnames]))


def line_buckets(line_no: str = "line_no", size: int = DEFAULT_BUCKET) -> list[Column]:
    return [F.floor(F.col(line_no) / size)]


def site_buckets(chrom: str = "chrom", pos: str = "pos", size: int = DEFAULT_BUCKET) -> list[Column]:
    return [F.col(chrom), F.floor(F.col(pos) / size)]


def dense_index_by_range(df: DataFrame, order: list[str], out: str = "idx", start: int = 0,
                         partitions: int | None = None) -> DataFrame:
    """``dense_index`` with buckets cut by range partitioning on ``order``.

    The range partitioner samples the keys, so buckets are balanced whatever
    the keys look like (shared prefixes, clustered values), and its partitions
    follow the order, so the partition number is a valid bucket. The sample,
    and so the cut, can vary between runs of an input that comes out of a
    shuffle, while the index reads the buckets twice (counts, then numbers).
    The bucketed rows are therefore checkpointed once to the session's shared
    checkpoint folder, which also cuts the lineage before numbering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)
    bucketed = (df.repartitionByRange(n, *order)
                .withColumn("_range", F.spark_partition_id())
                .checkpoint(eager=True))
    return dense_index(bucketed, order, [F.col("_range")], out=out, start=start).drop("_range")
