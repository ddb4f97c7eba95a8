"""Spark session helpers. Only the CLI creates a session; library functions accept any session."""

from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods; with this limit Spark splits the stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let multi-step jobs and streaming micro-batches reuse previously generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "tidymill") -> SparkSession:
    """Return a UTC session; master, memory and catalog are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG).getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
