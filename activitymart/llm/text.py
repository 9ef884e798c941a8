"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def normalise_text(column: str = "text") -> Column:
    """Normalise text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def digest(value: Column) -> Column:
    """Return a 16-byte MD5 hash to use as a join key; 64 bits would collide on billions of texts."""
    return F.unhex(F.md5(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return F.transform(F.array(value), body)[0]


def key_by_text_digest(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid name clashes, and add its text ``digest``."""
    return docs.select(
        F.struct("*").alias("row"), digest(normalise_text()).alias("digest")
    )


def unpack_row(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or overwriting ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed_df.select(F.inline(F.array(row)))
