"""Extract: stage uploaded documents unchanged, and land raw JSON as typed Parquet."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.counts import list_length
from activitymart.operators.copies import deduplicate_by_key
from activitymart.schema import EXPORT_FILES, RECORD, TEXT, struct
from activitymart.sources.exports import ACCEPTED, parse_documents, parse_lines
from activitymart.sources.keyed_table import KeyedTable
from activitymart.sources.scratch import materialized, scratch_folder
from activitymart.sources.tables import read_table, write_partitioned

log = logging.getLogger(__name__)


def get_staging_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the document staging table, keyed by ``object_name``.

    Documents are stored as rows rather than files: millions of small files are slow to list and
    read, and a name taken from the data is not safe to use as a path.
    """
    return KeyedTable(spark, path, EXPORT_FILES, ["object_name"])


def stage_uploads(uploads: DataFrame, path: str, batch: str | None = None) -> DataFrame:
    """Upsert the latest upload per object name, unparsed, and return the full staging table.

    Only documents newer than the staged version are written, so reruns are idempotent and
    late-arriving older uploads are ignored. A named ``batch`` is staged only once.

    The latest versions are selected from metadata alone. As long as their ids are few enough to
    broadcast, the documents are written to the staging table without a shuffle.
    """
    staging_table = get_staging_table(uploads.sparkSession, path)
    batch = batch or uuid.uuid4().hex
    if staging_table.batch_size(batch) is None:
        version = F.struct("uploaded_at", "file_id")
        latest_versions = uploads.groupBy("object_name").agg(
            F.max(version).alias("offered")
        )
        if staging_table.exists():
            staged_versions = staging_table.read().select(
                "object_name", version.alias("staged")
            )
            joined = latest_versions.join(staged_versions, "object_name", "left")
            latest_versions = joined.filter("staged is null or offered > staged")
        with materialized(latest_versions.select("offered.file_id")) as latest_file_ids:
            staging_table.upsert(
                uploads.join(latest_file_ids, "file_id", "left_semi"), batch
            )
    return staging_table.read()


def _write_landing_table(parsed: DataFrame, path: str) -> DataFrame:
    observation = Observation()
    observed = parsed.observe(
        observation, F.count_if(F.col("status") != ACCEPTED).alias("unreadable")
    )
    landed = write_partitioned(observed, path, "status")
    if observation.get["unreadable"]:
        log.warning(
            "Quarantined %d unreadable inputs in %s",
            observation.get["unreadable"],
            path,
        )
    return landed


def land_documents(uploads: DataFrame, path: str) -> DataFrame:
    """Parse JSON documents once, write them as typed Parquet and return the accepted records.

    Records are written to ``<path>/status=accepted``. Unparseable documents are quarantined with
    their ``file_id`` and raw text in ``<path>/status=rejected``.
    """
    landed = _write_landing_table(parse_documents(uploads), path)
    return landed.filter(F.col("status") == ACCEPTED).drop("status", "corrupt_text")


def land_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse JSON lines, write them partitioned by status and return all rows.

    If the feed has a ``line_id`` column, redelivered lines are deduplicated on it.
    """
    deduplicated = (
        deduplicate_by_key(lines, "line_id") if "line_id" in lines.columns else lines
    )
    return _write_landing_table(parse_lines(deduplicated), path)


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted records that ``land_documents`` or ``land_lines`` wrote to ``path``."""
    landed = spark.read.schema(struct(RECORD, status=TEXT)).parquet(path)
    return landed.filter(F.col("status") == ACCEPTED).drop("status")


def extract_stage_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage ``export_files`` and list each staged document with its size and checksum."""
    uploads = read_table(spark, folder, "export_files")
    staged = stage_uploads(uploads, scratch_folder(spark, "staging")).select(
        "object_name",
        "file_id",
        "uploaded_at",
        F.octet_length("content").cast("long").alias("byte_count"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    upload_counts = uploads.groupBy("object_name").agg(F.count("*").alias("uploads"))
    return staged.join(upload_counts, "object_name").select(
        "object_name",
        "file_id",
        "uploaded_at",
        "uploads",
        "byte_count",
        "content_sha256",
    )


def read_export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``export_files`` and list each accepted record with its post and comment counts."""
    uploads = read_table(spark, folder, "export_files")
    records = land_documents(uploads, scratch_folder(spark, "landed"))
    comment_count = F.aggregate(
        "posts.comments",
        F.lit(0).cast("long"),
        lambda acc, comments: acc + list_length(comments),
    )
    counts = {
        "post_count": list_length("posts.comments"),
        "comment_count": F.zeroifnull(comment_count),
    }
    return records.withColumns(counts).drop("posts")


def land_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``export_lines`` and return each line's status, with the raw text of corrupt lines."""
    landed = land_lines(
        read_table(spark, folder, "export_lines"), scratch_folder(spark, "landed")
    )
    post_count = F.when(F.col("status") == ACCEPTED, list_length("posts.post_id"))
    return landed.select(
        "line_id",
        "status",
        "user_id",
        "age",
        post_count.alias("post_count"),
        "corrupt_text",
    )
