"""Spark session setup for command-line jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These settings affect speed and memory use, but not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An update job generates about 300 classes. With the default of 100, every micro-batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
# Original value of each overridden (session, setting), repeated once per active override as a reference count.
_previous_values: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pairsync").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent overrides, the last to exit restores the original."""
    with _settings_lock:
        saved_values = _previous_values.setdefault((spark, name), [])
        saved_values.append(saved_values[0] if saved_values else spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            original = saved_values.pop()
            if not saved_values:
                del _previous_values[spark, name]
                if original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)
