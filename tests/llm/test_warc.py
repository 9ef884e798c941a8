"""Test WARC archives with round trips, independent file parsing and corrupted input.

All pages and records, including the corrupted ones, are synthetic.
"""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from activitymart.llm.duckdb_sql import PAGE_RECORDS
from activitymart.llm.warc_reader import (
    archived_pages,
    list_pages,
    read_archives,
    decode_chunked,
)
from activitymart.llm.warc_writer import write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def expected_pages(rows) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in rows
            if text == html and other_id is not None
        ]
        original_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                None,
            )
        )
    return expected


def make_warc_record(block: bytes, length: int | None = None, **headers) -> bytes:
    lines = [
        f"warc-{name.replace('_', '-')}: {value}" for name, value in headers.items()
    ]
    lines.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    forged_record = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\r\n\r"
    htmls = [
        *EDGE_CASE_TEXTS,
        forged_record,
        "\r\n" * 700,
        "é🙂" * 400,
        prose(1, 60_000),
    ]
    htmls += ["a" * 999] * 2 + ["é" * 500] * 30
    rows = [(i, f"https://example.invalid/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "é" * 500),
        (0, "a\r\nWARC-Type: revisit", "b"),
    ]
    path = str(tmp_path / "archives")
    pages = with_conflicting_columns(
        table(spark, "pages", rows), "record_id", "original"
    )
    write_archives(pages, path, segment_bytes=301, chunk_bytes=97)
    records = read_archives(spark, path)
    assert_rows(list_pages(records), expected_pages(rows))
    assert (
        records.filter(f"page_id = {htmls.index(forged_record)}").first().payload
        == forged_record.encode()
    )


def test_output_conforms_to_warc_spec(spark, tmp_path):
    pages = table(
        spark, "pages", [(1, "https://example.invalid/", "abcdefghijklmnopqrst")]
    )
    write_archives(
        pages.coalesce(1), str(tmp_path / "out"), segment_bytes=50, chunk_bytes=16
    )
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    data = archive_path.read_bytes()
    headers = []
    blocks = []
    while data:
        decompressor = zlib.decompressobj(31)
        stream = io.BytesIO(decompressor.decompress(data))
        data = decompressor.unused_data
        assert decompressor.eof and stream.readline() == b"WARC/1.1\r\n"
        lines = iter(stream.readline, b"\r\n")
        headers.append(dict(line.decode().strip().split(": ") for line in lines))
        blocks.append(stream.read(int(headers[-1]["Content-Length"])))
        assert stream.read() == b"\r\n\r\n"

    def get_header_values(name: str) -> list:
        return [header.get(f"WARC-{name}") for header in headers]

    full_block = b"".join(blocks)
    assert full_block.endswith(
        b"chunked\r\n\r\n10\r\nabcdefghijklmnop\r\n4\r\nqrst\r\n0\r\n\r\n"
    )
    assert get_header_values("Type") == ["response", "continuation", "continuation"]
    assert get_header_values("Segment-Number") == ["1", "2", "3"]
    assert get_header_values("Segment-Total-Length") == [
        None,
        None,
        str(len(full_block)),
    ]
    assert get_header_values("Segment-Origin-ID") == [
        None,
        *get_header_values("Record-ID")[:1] * 2,
    ]
    assert len(set(get_header_values("Record-ID"))) == 3


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    def make_first_segment(record_id: str, block: bytes, **headers) -> bytes:
        return make_warc_record(
            block, type="resource", record_id=record_id, segment_number=1, **headers
        )

    def make_continuation(
        origin_id: str, number: int, block: bytes, total_length: int | None = None
    ) -> bytes:
        headers = {} if total_length is None else {"segment_total_length": total_length}
        return make_warc_record(
            block, segment_origin_id=origin_id, segment_number=number, **headers
        )

    sha1 = base64.b32encode(hashlib.sha1(b"\xff123456789\r\n").digest()).decode()
    middle_segments = [
        make_continuation("whole", i + 1, str(i).encode()) for i in range(9, 0, -1)
    ]
    gzip_records = [
        make_continuation("whole", 11, b"\r\n", 12),
        *middle_segments,
        make_first_segment("gap", b"a"),
        make_first_segment("unfinished", b"a"),
        make_continuation("short", 2, b"b", 5),
        make_continuation("twice", 2, b"b", 2),
        make_warc_record(
            b"abc", type="resource", record_id="altered", payload_digest=f"sha1:{sha1}"
        ),
        make_warc_record(b"abc", length=50, type="resource", record_id="cut"),
    ]
    uncompressed_records = [
        make_first_segment("whole", b"\xff", payload_digest=f"sha1:{sha1}"),
        middle_segments[0],
        b"junk\r\n\r\n",
        make_continuation("gap", 3, b"c", 2),
        make_first_segment("short", b"a"),
        make_first_segment("twice", b"a"),
        make_continuation("twice", 2, b"x", 2),
        make_warc_record(b"no identifier", segment_number=1),
        make_warc_record(b"nor this one", segment_number=2, segment_total_length=25),
        make_warc_record(b"", type="metadata", record_id="folded\r\n\tname"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "two.warc").write_bytes(b"".join(uncompressed_records))
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"\xff123456789\r\n", None),
            ("folded name", b"", None),
            ("gap", None, "missing segment"),
            ("unfinished", None, "missing segment"),
            ("short", None, "wrong total length"),
            ("twice", None, "conflicting segments"),
            ("altered", b"abc", "wrong payload digest"),
            ("cut", None, "wrong content length"),
            (None, None, "not a record"),
            (None, None, "missing origin"),
            (None, None, "missing origin"),
        ],
    )


@pytest.mark.parametrize(
    "body, data",
    [
        (b"0\r\n\r\n", b""),
        (
            b"A;name=x\r\n0\r\n\r\n56789\r\n1 \r\n!\r\n000\r\nTrailer: y\r\n\r\n",
            b"0\r\n\r\n56789!",
        ),
        (b"", None),
        (b"3\r\nabc\r\n", None),
        (b"3\r\nabcd\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, data):
    assert decode_chunked(body) == data


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(table(spark, "pages", []), str(tmp_path / "out"))
    assert list_pages(read_archives(spark, str(tmp_path / "out"))).isEmpty()


def test_sample_data_round_trips(spark, sample_folder):
    rows = read_rows(sample_folder, "pages", "page_id", "url", "html")
    result = archived_pages(spark, sample_folder)
    assert_rows(result, expected_pages(rows))
    assert_matches_corpus_sql(result, sample_folder, PAGE_RECORDS)
