"""Restartable, deduplicated ingest of lab export rows.

Lab export rows arrive as Parquet files; a file may re-export rows already
sent (identical copies with the same ``(export_file, row_no)``). The stream
reads new files, and each micro-batch appends only keys that are not yet in
the target table:

* within the batch, copies collapse with ``dropDuplicates`` on the key;
* against the table, a ``left_anti`` join on the key, reading only the
  table's folders that the batch touches. Export files are hashed to a fixed
  number of folders, so their number doesn't grow with the data.

Progress is kept in a checkpoint, so after a stop the stream resumes with the
next unprocessed files. A batch replayed after a failure finds its rows
already in the table and appends nothing, so rows are neither lost nor
repeated. No state store grows with the data, and no watermark can drop a
late re-export.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.tables import path_exists

KEY = ["export_file", "row_no"]
BUCKET = "file_bucket"
BUCKETS = 64


def _with_bucket(rows: DataFrame) -> DataFrame:
    """Rows with the folder of the table that their export file belongs to."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64("export_file"), F.lit(BUCKETS)).cast("int"))


def read_ingested(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The table, with ``schema`` given so that no value is taken for a number."""
    return (spark.read.schema(StructType([*schema.fields, StructField(BUCKET, IntegerType())]))
            .parquet(table_path))


def upsert_batch(table_path: str):
    """``foreachBatch`` function appending the batch's new keys to ``table_path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _with_bucket(batch.dropDuplicates(KEY))
        if path_exists(spark, table_path):
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            existing = (read_ingested(spark, table_path, batch.schema)
                        .filter(F.col(BUCKET).isin(touched)).select(*KEY))
            rows = rows.join(existing, KEY, "left_anti")
        rows.write.mode("append").partitionBy(BUCKET).parquet(table_path)

    return run


def state_folder(base: str, source: str) -> str:
    """A folder per source below ``base``, so different inputs never share progress."""
    return os.path.join(base, "lab_export_ingest",
                        hashlib.sha1(source.encode()).hexdigest()[:16])


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                 pattern: str = "*.parquet", available_now: bool = True,
                 files_per_batch: int | None = None, handle=None):
    """Start the stream from the Parquet files of ``source_dir`` matching
    ``pattern`` into ``table_path``. ``handle`` takes each batch instead of the plain ingest."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(handle or upsert_batch(table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_lab_exports(spark: SparkSession, source_dir: str, base: str,
                       pattern: str = "*.parquet", version: str = "") -> DataFrame:
    """Run the ingest until all available files are processed; return the table.

    A stream reads each file name once. Where a file is rewritten in place, give its
    ``version``: with a new one all files are read again, and only new keys are appended.
    """
    folder = state_folder(base, os.path.join(source_dir, pattern))
    table = os.path.join(folder, "table")
    progress = os.path.join(folder, f"checkpoint-{version}" if version else "checkpoint")
    query = start_ingest(spark, source_dir, table, progress, pattern)
    query.awaitTermination()
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    return read_ingested(spark, table, schema).drop(BUCKET)
