"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activitymart.sources.files import TempFolder

_application_folders: dict[tuple[SparkContext, str], str] = {}
_step_folders: ContextVar[list[TempFolder]] = ContextVar("folders_of_step")


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="activitymart-"))
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Return a new scratch folder that the caller can remove before the application exits."""
    cache_key = (spark.sparkContext, _get_scratch_root(spark))
    if cache_key not in _application_folders:
        folder = TempFolder(spark, cache_key[1], "activitymart")
        folder.remove_on_exit()
        _application_folders.setdefault(cache_key, folder.path)
    folder = TempFolder(spark, _application_folders[cache_key], prefix)
    _step_folders.get([]).append(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path that survives executor loss and is removed on application exit."""
    return create_temp_folder(spark, prefix).path


def write_with_metrics(
    rows: DataFrame, path: str, **metric_exprs: Column
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the requested metrics plus the count as ``rows``.

    The metrics are observed during the write, so they do not trigger an extra Spark job.
    """
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    rows.observe(observation, F.count("*").alias("rows"), *aliased_exprs).write.parquet(
        path
    )
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and lets Spark plan
    downstream joins from the table's actual size.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the metrics from ``write_with_metrics``."""
    path = scratch_folder(rows.sparkSession, "step")
    metrics = write_with_metrics(rows, path, **metric_exprs)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


class IterationTable:
    """A scratch table replaced on each iteration, so at most two versions exist at once."""

    def __init__(self):
        self._folder: TempFolder | None = None

    def replace(
        self, rows: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` with metrics, then remove the prior version they may derive from."""
        spark = rows.sparkSession
        folder = create_temp_folder(spark, "step")
        metrics = write_with_metrics(rows, folder.path, **metric_exprs)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(folder.path), metrics

    def replace_by(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Replace the table with the result of ``step`` and clean up the step's scratch tables."""
        temp_folders: list[TempFolder] = []
        token = _step_folders.set(temp_folders)
        try:
            df = step()
        finally:
            _step_folders.reset(token)
        materialized_df, _ = self.replace(df)
        for folder in temp_folders:
            folder.remove()
        return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, so a stream does not accumulate scratch tables.

    If ``spark`` is given, the table is read in that session. This moves a micro-batch out of the
    streaming query's session, where Spark disables adaptive query execution.
    """
    folder = create_temp_folder(rows.sparkSession, "step")
    try:
        rows.write.parquet(folder.path)
        yield (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
