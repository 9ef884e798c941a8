"""Flatten nested user records into profile, post and comment rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.functions.conversions import to_instant, to_whole_number
from activitymart.functions.counts import total_exported_reactions, list_length
from activitymart.schema import USER
from activitymart.sources.tables import read_table

# Maps each flattened column name to its source field in the post struct.
_POST_FIELDS = {
    "post_id": "post_id",
    "post_location": "location",
    "post_text": "post_text",
    "post_reaction": "reactions",
    "no_post_shares": "shares",
    "post_tags": "tags",
    "post_timestamp": "timestamp",
    "post_comments": "comments",
}
_USER_FIELDS = ("age", "date_created", "email", "gender", "name", "user_id", "username")
_TIMESTAMP_COLUMNS = ("date_created", "post_timestamp")

# Sort keys that determine the latest export of a user or post.
RECORD_ORDER = ("exported_at", "record_id")
POST_ORDER = (*RECORD_ORDER, "post_number")


def _parse_if_timestamp(name: str) -> Column | str:
    return to_instant(name).alias(name) if name in _TIMESTAMP_COLUMNS else name


def profiles(records: DataFrame, *record_columns: str) -> DataFrame:
    """Select each record's user id and profile, with the age parsed as an integer."""
    typed_records = records.withColumn("age", to_whole_number("age"))
    return typed_records.select(*USER.columns, *record_columns)


def unnest_posts(
    records: DataFrame, *columns: str, keep_postless: bool = False
) -> DataFrame:
    """Explode each record's posts into one row per post and parse the timestamp columns.

    ``columns`` may include record-level columns, flattened post columns and ``post_number``, the
    1-based position. With ``keep_postless``, a record without posts yields one row numbered 0.

    Columns must be listed up front because Spark reads every field when it explodes a whole array
    of structs. Zipping only the requested fields prunes the rest, notably text, from the scan.
    """
    post_columns = [name for name in _POST_FIELDS if name in columns] or ["post_id"]
    field_arrays = [
        F.col(f"posts.{_POST_FIELDS[name]}").alias(name) for name in post_columns
    ]
    record_columns = [
        name for name in columns if name not in (*_POST_FIELDS, "post_number")
    ]
    explode = F.posexplode_outer if keep_postless else F.posexplode
    return (
        records.select(*map(_parse_if_timestamp, record_columns), *field_arrays)
        .select(
            *record_columns,
            explode(F.arrays_zip(*post_columns)).alias("position", "post"),
        )
        .selectExpr(*record_columns, "ifnull(position + 1, 0) as post_number", "post.*")
        .select(
            *(
                name if name in record_columns else _parse_if_timestamp(name)
                for name in columns
            )
        )
    )


def unnest_comments(records: DataFrame, *columns: str) -> DataFrame:
    """Explode each post's comments into rows of ``post_id`` and the comment struct ``entry``."""
    posts = unnest_posts(records, "post_id", "post_comments", *columns)
    return posts.select("post_id", *columns, F.explode("post_comments").alias("entry"))


def extract_post_counts(records: DataFrame) -> DataFrame:
    """Return the author and reaction, share and comment counts of each post export with an id."""
    key_columns = ("post_id", "user_id", *POST_ORDER)
    posts = unnest_posts(
        records, *key_columns, "post_reaction", "no_post_shares", "post_comments"
    )
    return posts.dropna(subset="post_id").select(
        *key_columns,
        total_exported_reactions("post_reaction").alias("reactions"),
        F.zeroifnull("no_post_shares").alias("shares"),
        list_length("post_comments").cast("long").alias("comments"),
    )


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``user_records`` beside each of its posts; users without posts stay."""
    records = read_table(spark, folder, "user_records")
    columns = ("record_id", "post_number", *_USER_FIELDS, *_POST_FIELDS)
    return unnest_posts(records, *columns, keep_postless=True)
