"""Relational warehouse over JDBC.

Reads split a table into ``num_partitions`` ranges of a numeric key column so
that executors read slices in parallel; writes insert in batches and can
truncate and reload a table. Connection settings always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(spark: SparkSession, url: str, table_or_query: str,
                   properties: dict[str, str] | None = None, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Read a table, or a query given as ``(SELECT ...) AS q``, in parallel slices.

    Without bounds the key range is looked up first with ``MIN``/``MAX``.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table_or_query}) b", properties=props).first()
        lower_bound, upper_bound = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table_or_query, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound + 1,
                           numPartitions=num_partitions, properties=props)


def write_warehouse(df: DataFrame, url: str, table: str, mode: str = "append",
                    properties: dict[str, str] | None = None, batch_size: int = 1000,
                    truncate: bool = False) -> None:
    """Insert rows in batches; ``mode='overwrite'`` with ``truncate`` empties and reloads."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if truncate:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode=mode, properties=props)
