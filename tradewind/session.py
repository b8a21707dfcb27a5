"""Session-level settings the jobs read: where shared output goes.

Jobs that persist tables (the warehouse layers, quarantine, incremental
fact, streaming sinks) write below one shared root. It comes from the
``tradewind.warehouse.dir`` setting when given, otherwise from a folder under
the cluster's ``spark.checkpoint.dir``, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tradewind.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster.")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the raw, cleaned and analytics layers."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/tradewind-warehouse"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the warehouse root for one run of a job."""
    return f"{warehouse_root(spark)}/runs/{purpose}-{uuid.uuid4().hex}"
