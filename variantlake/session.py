"""Spark session settings used by the command line and tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution so joins are re-planned from
# runtime sizes and skewed partitions are split, UTC timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    # Coalesce small shuffle partitions up to the advisory size rather than
    # keeping one per core: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoint data (numbering of new warehouse rows) once
    # nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated methods above the JVM's 8000-bytecode limit are never
    # JIT-compiled; fall back to interpreted operators instead of running them
    # as interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "variantlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder.
    On a cluster it must be set on the session. Only a session with a
    ``local`` master (one machine, as in tests) that names none gets a fresh
    folder of its own, which is then set on the session for later jobs.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        # DataFrame.checkpoint writes to the context's folder; point it at the
        # one the session names.
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    path = tempfile.mkdtemp(prefix="variantlake-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def state_dir(spark: SparkSession) -> str:
    """The folder for progress that later sessions go on from.

    Spark gives each session its own subfolder for checkpoints; this is the
    folder above, as ``spark.checkpoint.dir`` names it.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
