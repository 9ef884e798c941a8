"""Test chat examples against hand-written results and by round trip. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from activitymart.llm.chat import (
    audit_examples,
    chat_examples,
    escape,
    expand_conversations,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, table, with_conflicting_columns
from tests.support import assert_rows, physical_plan

FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "</turn>\n",
    "</role><turn>",
    "$1",
    "é🙂",
]


def generate_injection_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(count)]


def expected_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return expected


def test_creates_one_example_per_assistant_turn(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "</turn>"),
        ("assistant", "🙂"),
        ("user", "Bye"),
    ]
    turns_df = table(
        spark,
        "conversations",
        [(1, i, *message) for i, message in enumerate(messages)][::-1],
    )
    first_example = "<role>user</role><turn>Hi</turn>\n<role>assistant</role><turn><\\/turn></turn>\n"
    second_example = first_example + "<role>assistant</role><turn>🙂</turn>\n"
    transcript = second_example + "<role>user</role><turn>Bye</turn>\n"
    assert first_example[61:69] == "<\\/turn>" and second_example[105:106] == "🙂"
    assert_rows(
        expand_conversations(turns_df),
        [
            (1, 2, first_example, 61, 69, False),
            (1, 3, second_example, 105, 106, False),
            (1, 4, transcript, 140, 140, True),
        ],
    )


def test_escaping_round_trips_and_leaves_no_tags(spark):
    texts_df = table(
        spark,
        "text string",
        zip([*generate_injection_texts(2000), "if a < b: print('\\n')"]),
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert unescaped == text and not re.search("</?(role|turn)>", escaped)
        assert escaped == text or re.search("role>|turn>", text)


@pytest.mark.parametrize("task_chars", [2**28, 1000])
def test_edge_case_conversations_round_trip(spark, task_chars):
    rng = random.Random(2)
    texts = [*generate_injection_texts(100), *EDGE_CASE_TEXTS]
    roles = ["user", "assistant", "assistant", "system", None, "</role><turn>"]
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, *range(6)]), role, text)
        for role, text in zip(rng.choices(roles, k=200), rng.choices(texts, k=200))
    ]
    rows += [
        *rows[:5],
        (50, 0, "user", "unanswered"),
        (51, 0, "assistant", "long " * 200_000),
    ]
    rows += [(52, i, roles[i % 2], f"turn {i}") for i in range(300)]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", rows), "n_turns", "transcript"
    )
    audit_df = audit_examples(expand_conversations(turns_df, task_chars=task_chars))
    assert_rows(audit_df.select(audit_df.columns[:5]), expected_audit(rows))
    assert audit_df.filter("conv_id = 52").first().n_examples == 150


def test_empty_input_returns_no_rows(spark):
    assert audit_examples(
        expand_conversations(table(spark, "conversations", []))
    ).isEmpty()


def test_formats_sample_without_python_udfs_or_joins(spark, sample_folder):
    audit_df = audit_examples(chat_examples(spark, sample_folder))
    assert not re.search("Python|Arrow|Join", physical_plan(audit_df))
    rows = read_rows(sample_folder, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(audit_df.select(audit_df.columns[:5]), expected_audit(rows))
