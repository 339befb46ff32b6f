"""Session settings and the shared storage location of the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast
# of small join sides, partition coalescing and skew-join splitting), UTC
# timestamps, ANSI casts that fail on bad input, and stream state kept on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_STORE_FOLDER = "exam_analytics"


def build_session(master: str | None = None, app_name: str = "exam-analytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder where the jobs keep the tables they write.

    It lives under the shared folder the cluster names in
    ``spark.checkpoint.dir``, so every executor can read what another wrote
    and lineage can be cut by writing a table there. On a local master with
    no such setting a private folder is created once per session; on a
    cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by the cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="exam-analytics-"))
            base = sc.getCheckpointDir()
    return base.rstrip("/") + "/" + _STORE_FOLDER


def source_key(*paths: str) -> str:
    """Stable folder name for the tables derived from the given inputs."""
    import hashlib

    digest = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                   for p in paths).encode()).hexdigest()
    return digest[:16]
