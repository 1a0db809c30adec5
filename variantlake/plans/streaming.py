"""Streaming ingest query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reviews import newest_records
from ..session import state_dir
from ..sources.tables import file_version, is_folder, table_path
from ..streaming.alerts import ingest_alerts
from ..streaming.lab_exports import ingest_lab_exports
from .common import clinical_records, tables


def _exports(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Where a stream finds the lab exports: folder, file pattern and version of a single file."""
    path = table_path(folder, "lab_exports")
    if is_folder(spark, path):
        return path, "*.parquet", ""
    return folder, "lab_exports.parquet", file_version(spark, path)


def lab_export_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lab export rows after a restartable streaming ingest.

    Progress and the table live below the folder that ``spark.checkpoint.dir`` names, where
    the next session finds them. The table may be one file or a folder of part files.
    """
    source, pattern, version = _exports(spark, folder)
    table = ingest_lab_exports(spark, source, state_dir(spark), pattern, version)
    # Export times are stored without a zone; they are read as session-time
    # timestamps (UTC in this package's sessions), keeping every value.
    return table.withColumn("exported_at", F.col("exported_at").cast("timestamp"))


def pathogenic_finding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per patient and pathogenic variant of the lab exports, raised as rows arrive.

    Alerts and progress live below the folder that ``spark.checkpoint.dir`` names. Each run
    handles the rows that arrived since the last one and returns all alerts so far.
    """
    t = tables(spark, folder)
    pathogenic = newest_records(clinical_records(t)).filter("catalogue = 'pathogenic'")
    source, pattern, version = _exports(spark, folder)
    return ingest_alerts(spark, source, state_dir(spark), t.exons, pathogenic, pattern, version)
