"""A SparkSession configured for the report jobs.

Adaptive execution re-plans joins and coalesces small shuffles at run time and splits skewed partitions;
the session time zone is UTC so dates and hours of pitch times mean the same everywhere. Streaming state lives
in RocksDB (off the JVM heap, checkpointed as changelogs), so per-game and per-hour state can grow large.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "batterbox", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the report's defaults; ``conf`` overrides any of them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
