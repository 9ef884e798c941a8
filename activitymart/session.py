"""SparkSession setup. Only the CLI creates a session; library code uses the caller's."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and JARs come from ``spark-submit``."""
    config = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def add_package_to_worker_path() -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This works for a checkout on a single machine or on shared storage. On any other cluster,
    install the package or pass it with ``--py-files``.
    """
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
