"""Session settings and the shared work folder.

The jobs in this package write their intermediate tables (test rows, folds,
directions, edges) under one shared folder so that a lost executor never forces
a recomputation from the raw input and so that every artefact can be audited.
That folder is the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins at
# runtime (broadcasting a side only once its measured size is below the
# threshold, splitting skewed partitions otherwise) and coalesces small
# shuffle partitions; UTC keeps timestamp text stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files are removed as soon as it has run.

    Otherwise they stay until the driver's garbage collection, which may come after the
    whole job. Meant for tables that are written once and then read back.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    ``spark.checkpoint.dir`` when set, else the folder given to
    ``SparkContext.setCheckpointDir``. Without either, a local session uses a
    folder under its SQL warehouse; on a cluster that could be a folder of one
    machine, so the job stops with an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/itemweave-work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/itemweave/{job}/{uuid.uuid4().hex}"
