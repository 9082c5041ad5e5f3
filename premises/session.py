"""Session settings and shared-folder helpers.

Jobs never pick their own scratch space on a cluster: lineage cuts and
streaming checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) may fall
back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package is written against.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Broadcast only on measured sizes: no plan-time broadcast from estimates
    # (an exploded or filtered side can be far larger than estimated), while
    # adaptive execution still broadcasts a side whose shuffle output it has
    # measured to be small. Explicit broadcasts are made only after a count.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "premises",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    context). A local-mode session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="premises-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A path for results that later sessions read again.

    Spark makes a new folder below ``spark.checkpoint.dir`` for every session;
    results stand beside those folders.
    """
    return os.path.join(os.path.dirname(shared_dir(spark)), *parts)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables a job writes for itself."""
    return os.path.join(shared_dir(spark), *parts)
