"""Session settings and the shared work folder.

Jobs write their side tables (status tables, snapshots, staging copies) below
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
A job never picks a machine-local folder itself: when the setting is absent it
stops with an error, and only test or local runs set one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleet job relies on: UTC for timestamps without offset and for
# event dates, adaptive execution for skewed keys, and a window-group limit high
# enough to cover the largest read limit (500).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "voltaic",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job side tables.

    Read from the session. Only a local-mode session without one gets a fresh
    scratch folder (one machine, so a local folder is shared by all its tasks);
    a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltaic-"))
        directory = sc.getCheckpointDir()
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/voltaic/{job}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession) -> str:
    """The folder for what outlives an application, such as trained models.

    Named by ``voltaic.models.dir``, else by ``spark.checkpoint.dir`` (below which Spark gives each
    application a folder of its own, so the folder itself stays the same).
    """
    configured = spark.conf.get("voltaic.models.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (configured or shared_dir(spark)).rstrip("/")
