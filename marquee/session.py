"""Spark session settings and the shared work folder.

Jobs that write intermediate or published tables need a folder every executor
can reach. The cluster names it in ``spark.checkpoint.dir``; the jobs read it
from the session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on. Adaptive execution re-plans joins and coalesces
#: partitions from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Also registers it as the checkpoint directory of the context so that
    ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that every executor can read and write"
        )
    path = path.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Where published tables live: ``spark.marquee.warehouse.dir``, or a fixed place in the shared folder."""
    return spark.conf.get("spark.marquee.warehouse.dir", None) or f"{shared_dir(spark)}/marquee/warehouse"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Writes ``df`` to the shared checkpoint folder and returns the read-back frame.

    Cuts the lineage, so later steps (and recovery from a lost executor) do
    not recompute an expensive upstream plan. Use it for small results of
    large computations.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
