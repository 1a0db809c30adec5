"""Queries over whole lab files as they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lab_files as lf
from .common import tables


def lab_file_intake_report(spark: SparkSession, folder: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Dialect and well-formed rows of every lab file, to find bad exports before they are loaded.

    With ``quarantine_dir`` malformed lines are written there with file name and line number.
    """
    files = tables(spark, folder).lab_export_files
    if quarantine_dir:
        lf.malformed_lines(lf.judged_lines(files)).write.mode("overwrite").parquet(quarantine_dir)
    return lf.intake_report(lf.file_lines(files))


def lab_file_findings(spark: SparkSession, folder: str, out_dir: str | None = None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Findings of all lab files with their patients and variants.

    With ``out_dir`` the findings are written there, with ``quarantine_dir`` malformed lines too.
    """
    t = tables(spark, folder)
    judged = lf.judged_lines(t.lab_export_files)
    out = lf.findings(judged, t.patients, t.variants)
    if out_dir:
        out.write.mode("overwrite").parquet(out_dir)
    if quarantine_dir:
        lf.malformed_lines(judged).write.mode("overwrite").parquet(quarantine_dir)
    return out


def ingest_mixed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All lab files as one text table with a column for every header that occurs in them."""
    judged = lf.judged_lines(tables(spark, folder).lab_export_files)
    # Files share a few headers, so their distinct names are a short list.
    names = (judged.select(F.explode("header").alias("name")).filter("name is not null")
             .groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name")).orderBy("key"))
    return lf.as_table(judged, [r["name"].replace("\ufeff", "") for r in names.collect()])
