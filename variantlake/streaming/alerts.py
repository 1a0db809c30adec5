"""Alerts for pathogenic findings, raised from lab export rows as they arrive.

Each micro-batch is reduced to its distinct patients and descriptions, projected to the genome and
joined with the pathogenic sites. Alerts that the table doesn't hold yet are appended. Re-exported
rows, late rows and a replayed batch therefore raise nothing twice, without any state besides the table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sites import SITE, site_from_hgvs_g
from ..operators.projection import project_to_genome
from ..sources.tables import path_exists
from .lab_exports import start_ingest

ALERT = "national_id string, chrom string, pos bigint, ref string, alt string, clnsig string"
KEY = ["national_id", *SITE]


def alerts(rows: DataFrame, exons: DataFrame, pathogenic: DataFrame) -> DataFrame:
    """One row per patient and pathogenic site among ``rows`` of national_id and description."""
    rows = rows.select("national_id", "description").dropna().distinct()
    changes = rows.select(F.col("description").alias("id"), "description").distinct()
    projected, _ = project_to_genome(changes, exons)
    site = site_from_hgvs_g(F.col("hgvs_g"))
    sites = projected.select(F.col("id").alias("description"), *[site[c].alias(c) for c in SITE])
    known = sites.filter("chrom is not null").join(pathogenic.select(*SITE, "clnsig"), list(SITE))
    return rows.join(known, "description").select(*KEY, "clnsig").distinct()


def append_new(table_path: str, exons: DataFrame, pathogenic: DataFrame):
    """``foreachBatch`` function that appends a batch's new alerts to ``table_path``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        new = alerts(batch, exons, pathogenic)
        if path_exists(batch.sparkSession, table_path):
            told = batch.sparkSession.read.schema(ALERT).parquet(table_path).select(*KEY)
            new = new.join(told, KEY, "left_anti")
        new.write.mode("append").parquet(table_path)
    return run


def ingest_alerts(spark: SparkSession, source_dir: str, base: str, exons: DataFrame,
                  pathogenic: DataFrame, pattern: str = "*.parquet", version: str = "") -> DataFrame:
    """Handle all rows that arrived since the last run; return every alert so far.

    ``version`` tells a file rewritten in place from the one read before.
    """
    source = hashlib.sha1(os.path.join(source_dir, pattern).encode()).hexdigest()[:16]
    folder = os.path.join(base, "pathogenic_alerts", source)
    table, progress = os.path.join(folder, "table"), os.path.join(folder, f"checkpoint-{version}")
    start_ingest(spark, source_dir, table, progress, pattern,
                 handle=append_new(table, exons, pathogenic)).awaitTermination()
    return spark.read.schema(ALERT).parquet(table)
