"""Session settings and shared folders.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local session that
has none gets a private folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a refresh relies on at scale: runtime re-planning, skew splitting
# of hot join keys, and Parquet as the table format.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def local_session(app_name: str = "larder", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the web UI off, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    A local session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
