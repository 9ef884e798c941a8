"""Read WARC archives: parse records, reassemble segments and decode HTTP payloads."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.batches import SLICE_BYTES, map_column, iter_slices
from activitymart.llm.tables import read_corpus
from activitymart.llm.warc_writer import PAGE_ID_FIELD, write_archives
from activitymart.session import add_package_to_worker_path
from activitymart.sources.scratch import materialize, scratch_folder

_BLANK_LINE = b"\r\n\r\n"
_RECORD_SCHEMA = "headers map<string, string>, block binary, problem string"
_RECORD_TYPE = pa.struct(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
_PAYLOAD_SCHEMA = "payload binary, payload_digest string, problem string"
_PAYLOAD_TYPE = pa.struct(
    {"payload": pa.binary(), "payload_digest": pa.string(), "problem": pa.string()}
)
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_file(sections: Iterator[bytes]) -> Iterator[tuple[dict, bytes, str | None]]:
    """Parse the records of one file from its blank-line-delimited sections."""
    for raw_headers in sections:
        raw_headers = raw_headers.lstrip(b"\r\n")
        headers = (
            _parse_headers(raw_headers) if raw_headers.startswith(b"WARC/") else {}
        )
        if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
            if raw_headers:
                yield headers, raw_headers, "not a record"
            continue
        length = int(headers["content-length"])
        block = bytearray()
        # A block's trailing CRLF can form a blank line with the record trailer and be consumed
        # by the split. Appending the delimiter to the last section restores it.
        while len(block) <= length and (section := next(sections, None)) is not None:
            block += section + _BLANK_LINE
        has_valid_length = block[length:] in (b"\r\n", _BLANK_LINE)
        yield headers, bytes(block[:length]), (
            None if has_valid_length else "wrong content length"
        )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (batch_slice for batch in batches for batch_slice in iter_slices(batch))
    rows = (
        row for batch_slice in slices for row in zip(*batch_slice.to_pydict().values())
    )
    records, buffered_bytes = [], 0
    for _, file_rows in groupby(rows, itemgetter(0)):
        sections = (
            section for _, data in file_rows for section in data.split(_BLANK_LINE)
        )
        for record in _parse_file(sections):
            records.append(record)
            buffered_bytes += len(record[1]) + 100 * len(record[0])
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_TYPE))
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_TYPE))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``headers`` (with lowercase names), ``block`` and ``problem`` of each raw record.

    A ``.warc.gz`` file is streamed by a single task regardless of size. An uncompressed ``.warc``
    file is loaded in full and must be under 2 GB. Malformed records are returned with ``problem``
    set. A corrupt gzip stream fails the job unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    add_package_to_worker_path()
    compressed = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    sections = compressed.select(file_id, F.col("value").cast("binary"))
    return sections.union(uncompressed.select(file_id, "content")).mapInArrow(
        _parse_files, _RECORD_SCHEMA
    )


def get_header(name: str) -> Column:
    """Return the value of a record header, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name.lower()))


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble each segmented record, keeping the headers of its first segment.

    Segments may span files and arrive in any order. Unsegmented records pass through without a
    shuffle. Segments are deduplicated, but a record is emitted once per copy of its first segment.
    ``problem`` reports a missing segment, conflicting segments with the same number, or a total
    length mismatch. A segment with no identifier is kept as a separate record with ``problem`` set.
    """
    segment_number = get_header("WARC-Segment-Number").try_cast("int")
    origin_id = F.coalesce(
        get_header("WARC-Segment-Origin-ID"), get_header("WARC-Record-ID")
    )
    headers = F.struct(
        segment_number.alias("number"), F.map_entries("headers").alias("entries")
    )
    can_reassemble = segment_number.isNotNull() & origin_id.isNotNull()
    grouped = (
        records.filter(can_reassemble)
        .groupBy(origin_id.alias("origin"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct(segment_number.alias("number"), "block"))
            ).alias("parts"),
            F.map_from_entries(F.min(headers)["entries"]).alias("headers"),
            F.max(get_header("WARC-Segment-Total-Length").try_cast("long")).alias(
                "total"
            ),
            F.min("problem").alias("problem"),
            F.greatest(F.count_if(segment_number == 1), F.lit(1)).alias("copies"),
        )
        .withColumn(
            "block",
            F.expr("binary(array_join(cast(parts.block as array<string>), ''))"),
        )
    )
    segment_numbers = F.col("parts.number")
    total_length = F.col("total")
    has_gap = segment_numbers != F.sequence(F.lit(1), F.size(segment_numbers))
    segment_error = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting segments",
        )
        .when(has_gap | total_length.isNull(), "missing segment")
        .when(F.length("block") != total_length, "wrong total length")
    )
    reassembled = grouped.withColumn(
        "copy", F.expr("explode(sequence(1L, copies))")
    ).select("headers", "block", F.coalesce("problem", segment_error).alias("problem"))
    record_error = F.coalesce(
        "problem", F.when(segment_number.isNotNull(), "missing origin")
    )
    return (
        records.filter(~can_reassemble)
        .withColumn("problem", record_error)
        .unionByName(reassembled)
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, dropping extensions and trailers. Return None if malformed."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    return None


def _decode_payload(block: bytes | None, is_http: bool, declared: str | None) -> tuple:
    if block is None:
        return None, None, None
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if (
        _IS_CHUNKED.search(http_headers)
        and (payload := decode_chunked(payload)) is None
    ):
        return None, None, "broken chunks"
    sha1 = hashlib.sha1(payload)
    algorithm, _, expected_digest = (declared or "").lower().partition(":")
    encoded_digests = sha1.hexdigest(), base64.b32encode(sha1.digest()).decode().lower()
    is_mismatch = algorithm == "sha1" and expected_digest not in encoded_digests
    return payload, sha1.hexdigest(), "wrong payload digest" if is_mismatch else None


def _decode_payloads(records: pa.StructArray) -> pa.Array:
    columns = (column.to_pylist() for column in records.flatten())
    return pa.array(map(_decode_payload, *columns), _PAYLOAD_TYPE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per reassembled record under ``path``, with its decoded ``payload``.

    ``payload_digest`` is the SHA-1 of the decoded payload, validated against the record's header.
    A revisit has no payload; its ``refers_to`` holds the ``record_id`` of the original record.
    ``problem`` is null for valid records. Invalid records are not dropped.
    """
    record_type = get_header("WARC-Type")
    has_payload = F.isnull("problem") & ~record_type.eqNullSafe("revisit")
    inputs = F.struct(
        F.when(has_payload, F.col("block")).alias("block"),
        get_header("Content-Type").startswith("application/http").alias("is_http"),
        get_header("WARC-Payload-Digest").alias("declared"),
    )
    records = reassemble_segments(read_records(spark, path))
    return records.withColumn(
        "decoded", map_column(inputs, _decode_payloads, _PAYLOAD_SCHEMA)
    ).select(
        get_header("WARC-Record-ID").alias("record_id"),
        record_type.alias("record_type"),
        get_header("WARC-Target-URI").alias("url"),
        get_header(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        get_header("WARC-Refers-To").alias("refers_to"),
        "decoded.payload",
        "decoded.payload_digest",
        F.coalesce("problem", "decoded.problem").alias("problem"),
        "headers",
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return each page's payload size and digest, resolving revisits to their original response.

    ``refers_to`` is replaced with the response's ``page_id``. ``problem`` is set for revisits
    whose response is missing from ``records``.
    """
    payload_bytes = F.length("payload").cast("long")
    pages = materialize(
        records.withColumn("payload_bytes", payload_bytes).drop(
            "payload", "headers", "url"
        )
    )
    response = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    responses = pages.filter("record_type = 'response' and problem is null")
    responses = responses.groupBy(F.col("record_id").alias("refers_to")).agg(response)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = pages.filter(is_revisit).join(
        materialize(responses), "refers_to", "left"
    )
    revisit_error = F.when(is_revisit & F.isnull("response"), "missing response")
    return revisits.unionByName(
        pages.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "response.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "response.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        F.coalesce("problem", revisit_error).alias("problem"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives in scratch space and list the pages read back."""
    archive_path = scratch_folder(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages"), archive_path)
    return list_pages(read_archives(spark, archive_path))
