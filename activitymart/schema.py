"""Explicit schemas for every feed and table. No job uses schema inference.

Timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Reaction kinds that have a column in the engagement fact table.
REACTION_KINDS = ("angry", "haha", "like", "love", "sad", "wow")


def reaction_column(kind: str) -> str:
    """Return the name of the fact table's count column for a reaction kind."""
    return f"{kind}_reaction_count"


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


REACTION_COLUMNS = tuple(reaction_column(kind) for kind in REACTION_KINDS)
COUNT_COLUMNS = ("no_post_shares", *REACTION_COLUMNS, "comments_count", "tags_count")
PROFILE_COLUMNS = ("username", "name", "gender", "email", "age")

EXPORTED_COMMENT = struct(comment=TEXT, user_id=TEXT, timestamp=TEXT)
EXPORTED_POST = struct(
    post_id=TEXT,
    post_text=TEXT,
    location=TEXT,
    shares=LONG,
    timestamp=TEXT,
    tags=ArrayType(TEXT),
    reactions=MapType(TEXT, INT),
    comments=ArrayType(EXPORTED_COMMENT),
)
RECORD = struct(
    user_id=TEXT,
    username=TEXT,
    name=TEXT,
    gender=TEXT,
    email=TEXT,
    age=TEXT,
    date_created=TEXT,
    posts=ArrayType(EXPORTED_POST),
)

USER_RECORDS = struct(struct(record_id=LONG, exported_at=TIMESTAMP_NTZ), RECORD)
# Read schema for jobs that don't need comment text. Spark cannot prune nested arrays on its own.
_TEXTLESS_COMMENTS = ArrayType(struct(user_id=TEXT, timestamp=TEXT))
_TEXTLESS_POSTS = ArrayType(struct(EXPORTED_POST[:-1], comments=_TEXTLESS_COMMENTS))
RECORDS_WITHOUT_COMMENT_TEXT = struct(USER_RECORDS[:-1], posts=_TEXTLESS_POSTS)
EXPORT_FILES = struct(
    file_id=LONG, object_name=TEXT, uploaded_at=TIMESTAMP_NTZ, content=TEXT
)
EXPORT_LINES = struct(line_id=LONG, exported_at=TIMESTAMP_NTZ, payload=TEXT)
LEGACY_POSTS = struct(
    row_id=LONG,
    user_id=TEXT,
    date_created=TEXT,
    post_id=TEXT,
    post_text=TEXT,
    post_location=TEXT,
    post_timestamp=TEXT,
    no_post_shares=TEXT,
    post_tags=TEXT,
    post_reaction=TEXT,
    post_comments=TEXT,
)


@dataclass(frozen=True)
class ValidationRules:
    """Column constraints for a table. Every table is also checked for duplicate rows."""

    not_null: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


@dataclass(frozen=True)
class StarTable:
    """A table in the star schema. Loads use ``key`` to identify new rows."""

    name: str
    schema: StructType
    key: str
    rules: ValidationRules = ValidationRules()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def warehouse_name(self) -> str:
        return f"wh_{self.name}"

    def stored_name(self, overrides: Mapping[str, str] | None) -> str:
        """Return the table's name from ``overrides``, defaulting to ``warehouse_name``."""
        return (overrides or {}).get(self.name, self.warehouse_name)


USER = StarTable(
    name="user",
    schema=struct(
        user_id=TEXT, username=TEXT, name=TEXT, gender=TEXT, email=TEXT, age=INT
    ),
    key="user_id",
    rules=ValidationRules(not_null=("user_id", "username"), non_negative=("age",)),
)
POST = StarTable(
    name="post",
    schema=struct(
        post_id=TEXT, post_text=TEXT, post_location=TEXT, post_tags=ArrayType(TEXT)
    ),
    key="post_id",
    rules=ValidationRules(not_null=("post_id", "post_text")),
)
COMMENT = StarTable(
    name="comment",
    schema=struct(
        post_id=TEXT,
        comment_text=TEXT,
        user_id=TEXT,
        comment_timestamp=TIMESTAMP_NTZ,
        comment_id=TEXT,
    ),
    key="comment_id",
    rules=ValidationRules(not_null=("post_id", "user_id", "comment_timestamp")),
)
CALENDAR = StarTable(
    name="calendar",
    schema=struct(
        datetime=TIMESTAMP_NTZ,
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        weekday=INT,
        month_name=TEXT,
        quarter=INT,
        hour=INT,
        minute=INT,
    ),
    key="date",
)
ENGAGEMENT = StarTable(
    name="engagement",
    schema=struct(
        post_id=TEXT,
        user_id=TEXT,
        post_timestamp=TIMESTAMP_NTZ,
        user_created_date=TIMESTAMP_NTZ,
        no_post_shares=LONG,
        **dict.fromkeys(REACTION_COLUMNS, LONG),
        comments_count=LONG,
        tags_count=INT,
    ),
    key="post_id",
    rules=ValidationRules(not_null=("user_id", "post_id"), non_negative=COUNT_COLUMNS),
)
STAR_TABLES = (USER, POST, COMMENT, CALENDAR, ENGAGEMENT)

# Schemas of all tables a data folder may contain, keyed by table name.
TABLE_SCHEMAS = {
    "user_records": USER_RECORDS,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "legacy_posts": LEGACY_POSTS,
    **{table.warehouse_name: table.schema for table in STAR_TABLES},
}
