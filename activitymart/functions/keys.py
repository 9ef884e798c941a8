"""Surrogate keys and digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from activitymart.functions.conversions import as_column

# Field separator and null timestamp placeholder used to build comment IDs. Changing either would
# change the IDs and make previously loaded comments look new.
_SEPARATOR = "||"
_NULL_TIMESTAMP = "null"

# Up to this many bytes, shuffling a string is cheaper than hashing it.
_LONG_TEXT_THRESHOLD = 128


def comment_id(user_id: Column, post_id: Column, timestamp: Column) -> Column:
    """Return the hex SHA-256 of the user ID, post ID and timestamp.

    The comment text is excluded so that the ID is stable across edits.
    """
    timestamp_str = F.ifnull(timestamp.cast("string"), F.lit(_NULL_TIMESTAMP))
    return F.sha2(F.concat_ws(_SEPARATOR, user_id, post_id, timestamp_str), 256)


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, for comparing long strings without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def comparable(text: Column | str) -> Column:
    """Return a binary equality key: the raw bytes of a short string or the digest of a long one."""
    text = as_column(text)
    return F.when(F.octet_length(text) > _LONG_TEXT_THRESHOLD, digest(text)).otherwise(
        text.cast("binary")
    )
