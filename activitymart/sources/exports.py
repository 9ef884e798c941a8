"""Read raw JSON exports from files and parse them against the record schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from activitymart.functions.json_text import parse_json
from activitymart.functions.times import to_timestamp_ntz
from activitymart.schema import RECORD, TEXT, struct

ACCEPTED = "accepted"
REJECTED = "rejected"
MALFORMED = "malformed"
MISTYPED = "mistyped"

# Matches any JSON object, since a string field accepts any value and unknown fields are ignored.
_OBJECT_PROBE_SCHEMA = struct(user_id=TEXT)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as one upload row, with its path as name and its mtime as upload time.

    Each file is read by a single task and must be under 2 GB. Use JSON Lines for larger exports.
    """
    documents = spark.read.format("binaryFile").load(path)
    return documents.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("object_name"),
        to_timestamp_ntz("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines of JSON Lines files as ``payload``. Large files split across tasks."""
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    return lines.selectExpr("_metadata.file_path as source_file", "value as payload")


def parse_documents(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one accepted row per record, or one rejected row with the raw text.

    A document must be a complete JSON array of objects that match the record schema. Otherwise the
    entire document is rejected, because a partial export would be mistaken for a complete one.
    """
    parsed = uploads.select(
        "file_id", "content", parse_json("content", ArrayType(RECORD)).alias("records")
    )
    is_valid = F.ifnull(F.forall("records", F.isnotnull), F.lit(False))
    records = parsed.select(
        "file_id",
        F.when(is_valid, ACCEPTED).otherwise(REJECTED).alias("status"),
        F.when(~is_valid, F.col("content")).alias("corrupt_text"),
        F.when(is_valid, F.col("records")).alias("records"),
    ).select("*", F.posexplode_outer("records").alias("position", "record"))
    return records.filter(
        F.isnotnull("position") | (F.col("status") == REJECTED)
    ).selectExpr(
        "file_id", "position + 1 as record_number", "record.*", "corrupt_text", "status"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines into typed records. Invalid lines keep their text and get an error status.

    A line is malformed if it is not one complete JSON object, and mistyped if a known field does
    not match the record schema. Only invalid lines are parsed a second time to classify the error.
    Columns other than ``payload`` are passed through.
    """
    parsed = lines.withColumn("record", parse_json("payload", RECORD))
    status = (
        F.when(F.isnotnull("record"), ACCEPTED)
        .when(parse_json("payload", _OBJECT_PROBE_SCHEMA).isNotNull(), MISTYPED)
        .otherwise(MALFORMED)
    )
    return parsed.select(
        *lines.drop("payload").columns,
        "record.*",
        F.when(F.isnull("record"), F.col("payload")).alias("corrupt_text"),
        status.alias("status"),
    )
