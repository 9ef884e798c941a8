"""Extract, transform and load as one restartable run.

A failed stage raises. Each completed stage writes a marker file to the run's folder, so calling
again with the same ``Run`` resumes from the failed stage. A resumed load retries only the tables
that failed.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from activitymart.operators.incremental import Retry
from activitymart.plans.extract import (
    land_documents,
    land_lines,
    read_landed_records,
    stage_uploads,
    get_staging_table,
)
from activitymart.plans.load import load, star_specs
from activitymart.plans.transform import transform
from activitymart.sources import files
from activitymart.sources.targets import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Configuration for an ETL run stored in ``<work>/<name>``.

    ``name`` is also the warehouse batch name. The other fields are options for ``transform``,
    ``star_specs`` and ``load``.
    """

    name: str
    work: str
    output_files: int | None = None
    keep_unengaged: bool = False
    fail_on_violation: bool = False
    targets: Mapping[str, str] = field(default_factory=dict)
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    retry: Retry = Retry()

    @property
    def folder(self) -> str:
        return f"{self.work}/{self.name}"

    @property
    def landed(self) -> str:
        return f"{self.folder}/landed"

    @property
    def tables(self) -> str:
        return f"{self.folder}/tables"


def _run_stage_once(
    spark: SparkSession, run: Run, stage: str, stage_fn: Callable[[], object]
) -> None:
    marker_path = f"{run.folder}/_{stage}-done"
    if files.exists(spark, marker_path):
        log.info("Run %s has already finished its %s stage", run.name, stage)
        return
    stage_fn()
    files.touch(spark, marker_path)


def _transform_and_load(spark: SparkSession, run: Run, warehouse: Warehouse) -> None:
    specs = star_specs(run.tables, run.targets, run.keys)

    def transform_landed_records() -> None:
        records = read_landed_records(spark, run.landed)
        transform(
            records,
            run.tables,
            run.output_files,
            run.keep_unengaged,
            run.fail_on_violation,
        )

    _run_stage_once(spark, run, "transform", transform_landed_records)
    _run_stage_once(
        spark, run, "load", lambda: load(spark, specs, warehouse, run.name, run.retry)
    )


def run_etl(
    uploads: DataFrame,
    staging_path: str,
    run: Run,
    warehouse: Warehouse,
    only_new: bool = False,
) -> None:
    """Stage uploaded JSON documents, build the star schema and load the new rows.

    Runs share the staging table at ``staging_path`` and read all of it by default. With
    ``only_new``, a run reads only its own batch, so its cost scales with the new uploads. In that
    mode, a failed run must be resumed rather than replaced by a new one.
    """
    spark = uploads.sparkSession
    staging_table = get_staging_table(spark, staging_path)

    def land_staged_documents() -> None:
        land_documents(
            staging_table.read_batch(run.name) if only_new else staging_table.read(),
            run.landed,
        )

    _run_stage_once(
        spark, run, "extract", lambda: stage_uploads(uploads, staging_path, run.name)
    )
    _run_stage_once(spark, run, "land", land_staged_documents)
    _transform_and_load(spark, run, warehouse)


def run_lines_etl(lines: DataFrame, run: Run, warehouse: Warehouse) -> None:
    """Run the ETL on JSON Lines input.

    A corrupt line rejects one record, whereas ``run_etl`` rejects the whole document.
    """
    spark = lines.sparkSession
    _run_stage_once(spark, run, "land", lambda: land_lines(lines, run.landed))
    _transform_and_load(spark, run, warehouse)
