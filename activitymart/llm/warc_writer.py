"""Write web pages as WARC 1.1 archives, with revisit records and segmentation."""

import gzip
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitymart.llm.batches import map_column
from activitymart.llm.text import let
from activitymart.operators.bloom import sparse_left_join
from activitymart.sources import files
from activitymart.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
# Standard WARC profile for revisits whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Transfer-Encoding: chunked\r\n\r\n"
)
_MAX_SEGMENT_BYTES = 2**23


def _split_bytes(data: Column, max_bytes: int) -> Column:
    """Split binary data into parts of at most ``max_bytes``. Empty input gives an empty array."""

    def split(value: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(value) + 1, F.lit(max_bytes))
        parts = F.transform(starts, lambda start: F.substring(value, start, max_bytes))
        return F.filter(parts, lambda part: F.length(part) > 0)

    return let(data, split)


def _encode_chunked(payload: Column, chunk_bytes: int) -> Column:
    def encode_chunk(chunk: Column) -> Column:
        return F.concat_ws(
            "\r\n", F.hex(F.length(chunk)), chunk.cast("string"), F.lit("")
        )

    return F.concat(
        F.array_join(F.transform(_split_bytes(payload, chunk_bytes), encode_chunk), ""),
        F.lit("0\r\n\r\n"),
    )


def _record_id(*columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with ``payload``, ``digest``, ``record_id`` and any ``revisited`` record ID."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    records = hashed.withColumn("record_id", _record_id("page_id", "url", "digest"))
    originals = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .drop("size")
    )
    is_not_original = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = sparse_left_join(records, materialize(originals), ["digest"])
    return joined.withColumn(
        "revisited", F.when(is_not_original, F.col("original.record_id"))
    )


def _split_into_segments(
    pages: DataFrame, segment_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Return one row per output record: a full ``block`` or segment ``number`` of ``segments``."""
    body = F.when(
        F.isnull("revisited"), _encode_chunked(F.col("payload"), chunk_bytes)
    ).otherwise("")

    def split_block(block: Column) -> Column:
        total_length = F.length(block).alias("total")
        return F.transform(
            _split_bytes(block, segment_bytes),
            lambda part, i: F.struct(
                part.alias("block"), (i + 1).alias("number"), total_length
            ),
        )

    segments = F.inline(
        let(F.concat(F.lit(_HTTP_HEADERS), body).cast("binary"), split_block)
    )
    return pages.select(
        "page_id", "url", "digest", "record_id", "revisited", segments
    ).withColumn("segments", F.ceil(F.col("total") / segment_bytes))


def _serialise_record(date: datetime) -> Column:
    """Serialise a row from ``_split_into_segments`` as a binary WARC record."""
    segment_number = F.col("number")
    record_id = F.col("record_id")
    original_id = F.col("revisited")
    is_first = segment_number == 1
    record_type = F.when(original_id.isNull(), "response").otherwise("revisit")
    uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Type": F.when(is_first, record_type).otherwise("continuation"),
        "WARC-Record-ID": F.when(is_first, record_id).otherwise(
            _record_id(record_id, segment_number)
        ),
        "WARC-Date": F.lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(uri, F.lit("about:blank")),
        "WARC-Payload-Digest": F.when(is_first, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Refers-To": F.when(is_first, original_id),
        "WARC-Profile": F.when(is_first & original_id.isNotNull(), _REVISIT_PROFILE),
        "WARC-Segment-Number": F.when(F.col("segments") > 1, segment_number),
        "WARC-Segment-Origin-ID": F.when(~is_first, record_id),
        "WARC-Segment-Total-Length": F.expr(
            "if(number > 1 and number = segments, total, null)"
        ),
        PAGE_ID_FIELD: F.when(is_first, F.col("page_id")),
        "Content-Type": F.when(is_first, "application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    blank = F.lit("")
    block = F.col("block").cast("string")
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, blank, block, blank, blank
    ).cast("binary")


def _to_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member and strip its last byte.

    That byte is the most significant byte of the uncompressed length, so it is 0 below 16 MiB.
    Spark's text writer restores it as the line separator, which lets us write binary archives
    through Spark's commit protocol.
    """
    members = [
        gzip.compress(record, compresslevel=1, mtime=0)
        for record in records.to_pylist()
    ]
    if any(member[-1] for member in members):
        raise ValueError("The header of a record takes more than 8 MiB.")
    return pa.array([member[:-1] for member in members], pa.binary())


def write_archives(
    pages: DataFrame,
    path: str,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Each page is written as an HTTP response in chunks of ``chunk_bytes``, and each record is
    compressed separately. Responses longer than ``segment_bytes`` are split into continuation
    records. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes the response and the others become revisits. Only those pages are shuffled.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null ID sorts
    lowest. Rows tied for the largest ID all become responses, and duplicate rows produce duplicate
    records. Other columns are ignored.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"A segment holds 1 to {_MAX_SEGMENT_BYTES} bytes.")
    segments = _split_into_segments(
        _with_revisit_refs(pages, min_revisit_bytes), segment_bytes, chunk_bytes
    )
    members = map_column(
        _serialise_record(date or datetime.now(timezone.utc)),
        _to_truncated_gzip_members,
        "binary",
    )
    segments.select(members.cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    for name in files.names(pages.sparkSession, path, "part-*.txt"):
        part_path = f"{path}/{name}"
        files.rename(
            pages.sparkSession, part_path, f"{part_path.removesuffix('.txt')}.warc.gz"
        )
