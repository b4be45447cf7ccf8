"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: instants are compared in UTC, AQE re-plans
# joins and shuffle sizes at runtime and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing a table with many partition folders runs as a Spark job; a few dozen
    # tasks list them faster than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and outcome logs.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/ledgerlake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")
