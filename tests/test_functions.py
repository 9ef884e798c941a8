"""Unit tests for column functions, with ANSI mode on and off. Malformed inputs are synthetic."""

import json
from contextlib import suppress
from datetime import date, datetime, timedelta, timezone
from functools import partial
from hashlib import sha256

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from activitymart.functions import legacy_text, times
from activitymart.functions.conversions import to_instant, to_label, to_whole_number
from activitymart.functions.json_text import parse_json
from activitymart.functions.keys import comment_id, comparable
from activitymart.schema import LONG, RECORD, TEXT, struct
from tests.records import make_post, make_record
from tests.support import settings

REACTION_ENTRIES = st.tuples(
    st.sampled_from(["like", " like", "like\t", "Like", "unlike", "like it", ""]),
    st.sampled_from(["=", ":", ""]),
    st.sampled_from(["1", " -2", "+30\n", "7", "4.5", "x", ""]),
)

few_examples = hypothesis.settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def apply_to_texts(
    spark, column_fn, texts: list[str | None], cast_to: str = "string"
) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(texts, pa.string())}))
    results = df.select(column_fn(F.col("value").cast(cast_to))).toArrow().column(0)
    return results.to_pylist(maps_as_pydicts="strict")


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply_to_texts(spark, column_fn, list(cases)))) == cases


def test_timestamps_are_parsed_as_utc(either_mode):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "\t2024-07-01T10:00:00.25Z\n": datetime(2024, 7, 1, 10, 0, 0, 250_000),
        "2024-07-01T01:00:00+05:30": datetime(2024, 6, 30, 19, 30),
        "2024-07-01T01:00:00-00:30": datetime(2024, 7, 1, 1, 30),
    }
    invalid_inputs = [
        "2024-02-30",
        "01-07-2024",
        "2024-07-01T10:00:00}",
        "10:00:00",
        "NULL",
        "",
        None,
    ]
    assert_cases(either_mode, to_instant, valid_cases | dict.fromkeys(invalid_inputs))


@few_examples
@hypothesis.given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-840, 840),
        ),
        min_size=20,
    )
)
def test_timestamp_parsing_normalizes_any_utc_offset(spark, examples):
    def format_with_offset(instant: datetime, offset_minutes: int) -> str:
        offset = timedelta(minutes=offset_minutes)
        return (instant + offset).replace(tzinfo=timezone(offset)).isoformat()

    texts = [format_with_offset(*example) for example in examples]
    assert apply_to_texts(spark, to_instant, texts) == [
        instant for instant, _ in examples
    ]


def test_only_integers_within_range_are_parsed(either_mode):
    valid_cases = {"30": 30, " +7\n": 7, "-1": -1, "007": 7, "2147483647": 2147483647}
    invalid_inputs = [
        "2147483648",
        "27.5",
        "27.0",
        "1e2",
        "1.2k",
        "٣٠",
        "- 1",
        "NULL",
        "",
        None,
    ]
    assert_cases(
        either_mode, to_whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_labels_normalize_case_and_spaces_but_preserve_accents(spark):
    assert_cases(
        spark, to_label, {" Tea ": "tea", "TÉA": "téa", "\ttea": "\ttea", " ": None}
    )


def test_comment_id_hashes_user_id_post_id_and_timestamp(spark):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def make_comment_id_fn(user_id: str | None):
        return lambda text: comment_id(F.lit(user_id), F.lit("p1"), to_instant(text))

    cases = {
        "2024-07-01T10:00:00.250Z": sha256_hex("ü||p1||2024-07-01 10:00:00.25"),
        "2024-07-01 12:00:00+02:00": sha256_hex("ü||p1||2024-07-01 10:00:00"),
        None: sha256_hex("ü||p1||null"),
    }
    assert_cases(spark, make_comment_id_fn("ü"), cases)
    assert_cases(spark, make_comment_id_fn(None), {None: sha256_hex("p1||null")})


def test_long_strings_are_compared_by_hash_of_full_value(spark):
    long_text = "word " * 5000
    texts = [long_text, long_text, long_text + "!", "short", "", None]
    digest, duplicate_digest, modified_digest, *short_keys = apply_to_texts(
        spark, comparable, texts
    )
    assert digest == duplicate_digest != modified_digest and len(digest) == 32
    assert short_keys == [b"short", b"", None]


def test_parse_json_requires_one_complete_value_matching_schema(either_mode):
    valid_cases = {
        '{"n": 1, "text": 2, "unknown": []}': {"text": "2", "n": 1},
        "{}": {"text": None, "n": None},
    }
    invalid_inputs = [
        '{"n": "1"}',
        '{"n": 1',
        '{"n": 1} x',
        "{}, {}",
        "[{}]",
        "{'n': 1}",
        "7",
        "",
        None,
    ]
    parse = partial(parse_json, data_type=struct(text=TEXT, n=LONG))
    assert_cases(either_mode, parse, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_json_accepts_same_inputs_as_strict_parser(either_mode):
    posts = make_post(tags=[]), make_post(tags=None, post_text='"]}, {[')
    document = json.dumps([make_record(*posts), make_record(), None], separators=",:")
    ends = [i for i in range(len(document) + 1) if document[i - 1] in "]}"]
    starts = [i for i in range(len(document)) if document[i] in "[{"]
    texts = [
        *(part for i in range(len(document)) for part in (document[:i], document[i:])),
        *(document[start:end] for start in starts for end in ends),
        '{"post_id":"p1"},{"post_id":"p2"}]}',
        '{"user_id":"a"},null]} junk',
        '[{"user_id":"a"}],[]]} junk',
        '{"user_id":"a"},null],"more":[{}',
    ]

    def try_parse_strict(text: str):
        with suppress(ValueError):
            return json.loads(text)

    for data_type, python_type in (RECORD, dict), (ArrayType(RECORD), list):
        parsed = apply_to_texts(
            either_mode, partial(parse_json, data_type=data_type), texts
        )
        accepted = {text for text, value in zip(texts, parsed) if value is not None}
        assert accepted == {
            text for text in texts if isinstance(try_parse_strict(text), python_type)
        }


def test_parse_json_preserves_numeric_literals_in_string_fields(either_mode):
    numbers = ["27.50", "1e2", "-0.10E+05", "12"]
    cases = {
        f'{{"text" : {number}}}': {"text": number, "n": None} for number in numbers
    }
    cases[r'{"text": "\"text\": 1.50"}'] = {"text": '"text": 1.50', "n": None}
    invalid_inputs = ['{"n": 1.5}', '{"text": 01.5}', '{"text": 1.}', '{"text": 1.5.1}']
    parse = partial(parse_json, data_type=struct(text=TEXT, n=LONG))
    assert_cases(either_mode, parse, cases | dict.fromkeys(invalid_inputs))


def test_parse_reactions(either_mode):
    cases = {
        "{like=3, love : -1}": {"like": 3, "love": -1},
        "{like=1, Like=5, like=+2}": {"Like": 5, "like": 2},
        "{bad, like=2.5, wow=99999999999}": {"like": None, "wow": None},
        "{}": {},
        "{like=1e3, sad=-2.5E-1, wow=4}": {"like": None, "sad": None, "wow": 4},
        "{like=1e3, like=2}": {"like": 2},
        "{like=2, love=x}": None,
        "{like=x, like=2}": None,
        "{like=1e}": None,
        "{like=e3}": None,
        "{like=}": None,
        "NULL": None,
    }
    assert_cases(either_mode, legacy_text.parse_reactions, cases)


@few_examples
@hypothesis.given(st.lists(st.lists(REACTION_ENTRIES, max_size=6), min_size=40))
def test_parse_reactions_matches_reference_implementation(spark, examples):
    def parse_entries(entries: list[tuple[str, str, str]]) -> dict | None:
        pairs = [
            (key.strip(), value.strip())
            for key, separator, value in entries
            if separator
        ]
        if any(value in ("x", "") for _, value in pairs):
            return None
        return {key: None if "." in value else int(value) for key, value in pairs}

    texts = ["{" + ",".join(map("".join, entries)) + "}" for entries in examples]
    assert apply_to_texts(spark, legacy_text.parse_reactions, texts) == list(
        map(parse_entries, examples)
    )


def test_parse_tags(either_mode):
    cases = {
        "[a, b]": ["a", "b"],
        "a ,[b]": ["a", "b"],
        "[a,]": ["a", ""],
        "[ ]": [],
        "NULL": [],
    }
    assert_cases(either_mode, legacy_text.parse_tags, cases | {None: []})


def test_parse_comments_skips_truncated_entry(either_mode):
    truncated = "[{comment=null, user_id=u1, timestamp=}, {comment=lost, user_id=u"
    cases = {
        truncated: [{"comment": None, "user_id": "u1", "timestamp": ""}],
        "[]": [],
        "NULL": None,
    }
    assert_cases(either_mode, legacy_text.parse_comments, cases)
    assert_cases(
        either_mode, legacy_text.count_comments, {truncated: 1, "[]": 0, "NULL": None}
    )


@few_examples
@hypothesis.given(st.lists(st.lists(st.text("ab ,{}[]$=\n😀")), min_size=10))
def test_parse_comments_preserves_embedded_delimiters(spark, comment_lists):
    def serialize(comments: list[str]) -> str:
        return (
            "["
            + ", ".join(
                f"{{comment={text}, user_id=u, timestamp=t}}" for text in comments
            )
            + "]"
        )

    parsed = apply_to_texts(
        spark, legacy_text.parse_comments, list(map(serialize, comment_lists))
    )
    assert [
        [entry["comment"] for entry in comments] for comments in parsed
    ] == comment_lists


def test_time_helpers_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected = {
        times.hour_start: [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)],
        times.week_start: [date(2024, 3, 4), date(1969, 12, 29)],
        times.month_label: ["2024-03", "1969-12"],
        lambda instant: times.time_bucket(instant, times.HOUR): [475_010, -1],
        lambda instant: times.to_timestamp_ntz(times.to_timestamp_ltz(instant)): [
            in_dst_gap,
            before_epoch,
        ],
    }
    for column_fn, results in expected.items():
        assert (
            apply_to_texts(
                spark, column_fn, [str(in_dst_gap), str(before_epoch)], "timestamp_ntz"
            )
            == results
        )
