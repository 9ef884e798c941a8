"""Test quality metrics against brute force, and filtering on handcrafted and labelled documents."""

import random
import re
from collections import Counter

import pytest

from activitymart.llm.quality import COUNTS, Rule, assess_quality, document_quality
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, physical_plan


def expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "<"], k=size)) for size in range(0, 400, 7)
    ]
    passage = prose(1, 15)
    boundary_texts = [
        f"{passage} {prose(2, filler_words)} {passage}" for filler_words in (69, 70)
    ]
    rows = make_edge_case_rows(
        [*random_texts, *boundary_texts, "a " * 8, "a " * 9, prose(3, 100_000) * 2]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows), "kept", "n_words")
    assessed = assess_quality(docs)
    assert len(set(assessed.columns)) == len(assessed.columns)
    assert_rows(
        assessed.select("doc_id", *COUNTS, "base_failed", "row"),
        [(doc_id, *expected_quality_metrics(text), "mine") for doc_id, text in rows],
    )


def test_each_rule_flags_its_own_violation(spark):
    lines = [prose(seed, 6) for seed in range(12)]
    cases = {
        prose(1): [],
        prose(1, 19): ["n_words"],
        f"{prose(1)} {prose(1)}": ["repeat_word_ratio"],
        f"{prose(1, 20)} {'x' * 400}": ["mean_word_length"],
        " | ".join(generate_words(1, 40)): ["symbol_ratio"],
        prose(1).upper(): ["stop_word_ratio"],
        " ".join(f"{word} {word}" for word in generate_words(1, 40)): ["stutter_ratio"],
        prose(1) + "\nmenu" * 5: ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_line_ratio"],
    }
    assessed = assess_quality(
        create_documents_df(spark, [(0, text, "en") for text in cases])
    )
    assert_rows(
        assessed.select("text", "broken_rules", "kept"),
        [(text, violations, not violations) for text, violations in cases.items()],
    )


def test_stop_word_rule_skips_non_english_documents(spark):
    docs = create_documents_df(
        spark, [(0, prose(1).upper(), language) for language in ("en", "fi", None)]
    )
    assert_rows(assess_quality(docs).filter("kept").select("lang"), [("fi",), (None,)])
    assert assess_quality(docs.drop("lang")).filter("kept").count() == 3


def test_custom_rules_override_defaults_but_not_base_rules(spark):
    docs = create_documents_df(
        spark, enumerate([prose(1, 10), "# " + prose(1, 30), prose(1, 50)])
    )
    assessed = assess_quality(docs, [Rule("n_words", at_most=40)])
    assert_rows(assessed.filter("kept").select("doc_id"), [(1,)])
    with pytest.raises(ValueError, match="Unknown measure"):
        assess_quality(docs, [Rule("beauty", at_least=1)])


def test_assess_quality_handles_empty_table(spark):
    assert assess_quality(create_documents_df(spark, [])).isEmpty()


def test_sample_data_matches_labels_without_shuffle_or_udfs(spark, sample_folder):
    result = document_quality(spark, sample_folder)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result.filter("kept")))
    texts = read_rows(sample_folder, "documents", "doc_id", "text")
    assert_rows(
        result.select("doc_id", *COUNTS, "base_failed"),
        [(doc_id, *expected_quality_metrics(text)) for doc_id, text in texts],
    )
    labels = dict(read_rows(sample_folder, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in result.filter("not base_failed").collect()
        if row.doc_id in labels
    ]
    assert (
        sum(row.kept == labels[row.doc_id] for row in labelled_rows)
        >= 0.98 * len(labelled_rows)
        > 0
    )
