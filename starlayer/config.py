"""Session settings the jobs rely on.

Timestamps are UTC instants and calendar fields (year, month) are taken in UTC, so
the session time zone must be UTC. Adaptive execution re-plans joins from measured
sizes (broadcasting a dimension only when it is actually small) and splits skewed
join partitions. Shared state (checkpoints, job state) goes under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Set the session options above (all can change at run time)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When it is not set, a session on one machine gets a scratch folder; any other raises,
    as state must never go to a machine-local folder of a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="starlayer-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
