"""Named Parquet tables in a folder.

A folder holds one ``<name>.parquet`` per table (warehouse snapshot, lab
exports, catalogue lines). Readers return lazy DataFrames, so projections and
filters written later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _located(spark: SparkSession, path: str):
    """``path`` and its file system (local, HDFS or object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath, fs = _located(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file."""
    hpath, fs = _located(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def file_version(spark: SparkSession, path: str) -> str:
    """Length and change time of a file, which differ once it was rewritten."""
    hpath, fs = _located(spark, path)
    status = fs.getFileStatus(hpath)
    return f"{status.getLen()}-{status.getModificationTime()}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in ``path``; none if it doesn't exist."""
    hpath, fs = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which other sessions see at once or not at all."""
    hpath, fs = _located(spark, path)
    fs.create(hpath, True).close()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).variants``.

    Each table is opened once per accessor, so its files are listed once
    however many branches of a query read it (listing a large table on an
    object store is slow); every branch still prunes its own columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]
