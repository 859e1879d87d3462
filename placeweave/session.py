"""SparkSession helpers and recommended configuration. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages fan out rows right after a shuffle, so keep even small partitions as separate tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming and iterative jobs repeat the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Avoid overhead that slows short jobs: detailed plan strings, per-session class loaders, Python call site capture.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("placeweave").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
