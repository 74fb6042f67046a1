"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job assumes: adaptive execution with skew-join splitting,
#: UTC session time (the data's timestamps are zone-less), ANSI mode, and
#: removal of checkpoint files once their DataFrames are released (jobs
#: checkpoint intermediates into the shared folder).
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "marketlens", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to the cluster manager when ``None``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
