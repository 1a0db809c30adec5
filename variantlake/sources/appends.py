"""Appends to several tables that a stop at any point neither loses nor repeats.

A run first writes all its new rows, ids included, to a hidden folder of its own,
and marks itself ready once the rows of every table are there. Only then are they appended to the
tables, and the run is marked done. The next load first finishes ready runs: it appends
those of their rows that a table doesn't hold yet. Runs that never got ready are ignored, so
their rows count as not loaded and get new ids. One load may write to a warehouse at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import create_marker, folder_names, path_exists


def write(rows: DataFrame, path: str, mode: str = "error") -> None:
    rows.write.mode(mode).parquet(path)


class Appends:
    """The runs of one warehouse. ``ids`` names each table's id column, ``paths`` its folder.

    Columns of added rows that start with ``_`` stay in the run's own folder. They keep what the
    table has no column for, such as whose a report without a sample is.
    """

    def __init__(self, spark: SparkSession, runs: str, paths: dict[str, str], ids: dict[str, str]):
        self.spark, self.runs, self.paths, self.ids = spark, runs, paths, ids
        self.finished: list[str] = []

    def _ready(self) -> list[str]:
        return [r for r in sorted(folder_names(self.spark, self.runs))
                if path_exists(self.spark, f"{self.runs}/{r}/ready")]

    def finish(self) -> None:
        """Append what ready runs have not appended yet."""
        for run in self._ready():
            if not path_exists(self.spark, f"{self.runs}/{run}/done"):
                self._publish(run)

    def _publish(self, run: str) -> None:
        for name, path in self.paths.items():
            rows = self.spark.read.parquet(f"{self.runs}/{run}/{name}")
            rows = rows.select(*[c for c in rows.columns if not c.startswith("_")])
            if path_exists(self.spark, path):
                there = self.spark.read.schema(rows.schema).parquet(path).select(self.ids[name])
                rows = rows.join(there, self.ids[name], "left_anti").select(*rows.columns)
            write(rows, path, "append")
        create_marker(self.spark, f"{self.runs}/{run}/done")
        self.finished.append(run)

    def add(self, rows: dict[str, DataFrame]) -> None:
        """Append numbered ``rows`` to their tables, all or none."""
        run = f"run-{len(folder_names(self.spark, self.runs)):06d}-{uuid.uuid4().hex[:8]}"
        for name in self.paths:
            write(rows[name], f"{self.runs}/{run}/{name}")
        create_marker(self.spark, f"{self.runs}/{run}/ready")
        self._publish(run)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Rows that loads appended to a table folder, with the columns of ``schema``."""
        path = self.paths[name]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def added(self, name: str, runs: list[str] | None = None) -> DataFrame | None:
        """Rows of ready runs with their ``_`` columns and ``_run``; None without such runs."""
        runs = self._ready() if runs is None else runs
        if not runs:
            return None
        rows = self.spark.read.parquet(*[f"{self.runs}/{r}/{name}" for r in runs])
        return rows.withColumn("_run", F.regexp_extract(F.input_file_name(), r"(run-\d+-\w+)", 1))

    def counts(self) -> DataFrame:
        """(run, table_name, rows): how many rows each run added to each table."""
        out = self.spark.createDataFrame([], "run string, table_name string, rows long")
        for name in self.paths if self._ready() else ():
            out = out.union(self.added(name).groupBy("_run").agg(F.count("*"))
                            .select("_run", F.lit(name), "count(1)"))
        return out


def single_table(spark: SparkSession, path: str, name: str, id_col: str) -> Appends:
    """Appends to one table folder, the runs in a hidden folder inside it."""
    return Appends(spark, os.path.join(path, "_runs"), {name: path}, {name: id_col})
