"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation is unnecessary with a single session and slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
