"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A union of co-partitioned inputs whose shuffles AQE coalesced to different sizes
    # can fail when the union keeps its inputs' partitioning; keep it off.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app_name: str = "paysift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on.

    ``conf`` adds or overrides settings, e.g. ``{"spark.sql.shuffle.partitions": "8"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
