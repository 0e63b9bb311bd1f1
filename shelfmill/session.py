"""SparkSession setup for the CLI. The library itself works with any classic session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(
    app_name: str = "shelfmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(conf or {})})
        .getOrCreate()
    )
