"""The shared folder that jobs write tables, versions and stream checkpoints into.

On a cluster this is the reliable, shared location named by ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint()`` writes to). It is read from the session,
never invented: writing to a machine-local temporary folder would lose data when an
executor or the driver host goes away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the session's checkpoint folder, joined with ``parts``.

    Raises when the session names no checkpoint folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach."
        )
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts if p]])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return shared_dir(spark, "paysift", job, uuid.uuid4().hex)
