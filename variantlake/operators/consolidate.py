"""Merging rows that a warehouse stores more than once, and repointing what refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_ids(table: DataFrame, key: str, id_col: str) -> DataFrame:
    """``removed_id, kept_id`` for every row whose key a row with a lower id has."""
    lowest = (table.groupBy(F.col(key).alias("_key"))
              .agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return (table.select(F.col(key).alias("_key"), F.col(id_col).alias("removed_id"))
            .join(lowest, "_key").filter("removed_id <> kept_id").select("removed_id", "kept_id"))


def merge_rows(table: DataFrame, moved: DataFrame, id_col: str, together: list[str] | None = None) -> DataFrame:
    """``table`` without removed rows; nulls of a kept row take the value of its lowest id that has one.

    The columns ``together`` count as one value, which is null if any of them is. Only rows with
    duplicates are grouped; all others pass as they are.
    """
    together = together or []
    members = moved.select(F.col("removed_id").alias("_id"), "kept_id").union(
        moved.select("kept_id", "kept_id").distinct())
    groups = table.join(members, table[id_col] == members["_id"])
    whole = reduce(lambda a, c: a & F.col(c).isNotNull(), together, F.lit(True))
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(id_col))).alias(c)
             for c in table.columns if c not in (id_col, *together)]
    if together:
        values = F.struct(*together)
        first.append(F.coalesce(F.min_by(values, F.when(whole, F.col(id_col))),
                                F.min_by(values, id_col)).alias("_together"))
    merged = groups.groupBy("kept_id").agg(*first).withColumnRenamed("kept_id", id_col)
    if together:
        merged = merged.select("*", "_together.*")
    alone = table.join(members.select("_id"), table[id_col] == F.col("_id"), "left_anti")
    return alone.unionByName(merged.select(*table.columns))


def repoint(table: DataFrame, moved: DataFrame, ref_col: str) -> DataFrame:
    """``table`` with references to removed rows naming the kept ones."""
    kept = moved.select(F.col("removed_id").alias("_removed"), F.col("kept_id").alias("_kept"))
    return (table.join(kept, table[ref_col] == kept["_removed"], "left")
            .withColumn(ref_col, F.coalesce("_kept", ref_col)).select(*table.columns))


def moved_rows(moved: DataFrame, referring: list[tuple[DataFrame, str]], name: str) -> DataFrame:
    """One row per removed row with the number of referring rows that named it."""
    counts = reduce(DataFrame.union, [t.groupBy(F.col(c).alias("removed_id")).agg(F.count(F.lit(1)).alias("n"))
                                      for t, c in referring])
    counts = counts.groupBy("removed_id").agg(F.sum("n").alias("n"))
    return moved.join(counts, "removed_id", "left").select(
        F.lit(name).alias("table_name"), "removed_id", "kept_id", F.coalesce("n", F.lit(0)).alias("moved_rows"))
