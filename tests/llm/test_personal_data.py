"""Test PII detection against reference regexes and disclosure risk against the PMI formula.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from activitymart.llm import personal_data
from activitymart.llm.identifiers import KINDS, find_identifiers
from activitymart.llm.personal_data import (
    SanitisationPolicy,
    personal_data_spans,
    sanitise,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@.-+ (_é\u066307",
    "a@b",
    ".c",
    "1.2",
    ".255",
    ".256",
    "+1234",
    CARD_NUMBER,
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def find_identifiers_by_regex(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_identifiers_match_reference_regexes(fragments):
    assert find_identifiers("".join(fragments)) == find_identifiers_by_regex(
        "".join(fragments)
    )


def test_long_character_runs_are_scanned_in_linear_time():
    digit_run = "7" * 1_000_000
    assert (
        find_identifiers(
            f"{digit_run} @ {'a' * 1_000_000}@ {digit_run}.1.1.1 +{digit_run}"
        )
        == []
    )


def test_only_disclosing_terms_are_generalised_or_removed(spark):
    clean_texts = [f"mail the station {i}" for i in range(30)]
    cases = {
        "mail Zyxwell in Stavely kim@example.invalid": "mail [REMOVED] in Sta* [EMAIL]",
        "zyxwell, the Stavely KIM@example.invalid": "[REMOVED], the Sta* [EMAIL]",
        "in copies of 10.0.0.1 Quorn says nothing new": "in copies of [IP] Quorn says nothing new",
        f"in {CARD_NUMBER} 152.1.2.3 and +1 (555) 010-0000.": "in [ADJOINING] [IP] and [PHONE].",
        "in root@10.0.0.2, with Gout": "in [EMAIL], with [PROTECTED]",
        "in in": "in in",
        **{f"in {text}": f"in {text}" for text in clean_texts},
    }
    texts = [*cases, "in copies of 10.0.0.1 Quorn says nothing new"]
    sanitised = sanitise(
        create_documents_df(spark, enumerate(texts)),
        SanitisationPolicy(protected=frozenset({"gout"})),
    )
    assert_rows(
        sanitised.select("doc_id", "text"), enumerate(cases[text] for text in texts)
    )


def test_everywhere_policy_sanitises_disclosing_terms_without_entity_mention(spark):
    texts = [
        *(f"gout colchicine {i}" for i in range(9)),
        *(f"cold {i}" for i in range(40)),
    ]
    docs = create_documents_df(spark, enumerate(["Colchicine 1", *texts]))
    sanitised = sanitise(
        docs, SanitisationPolicy(protected=frozenset({"gout"}), everywhere=True)
    )
    assert_rows(
        sanitised.filter("doc_id in (0, 1, 10)").select("text"),
        [("Col* 1",), ("[PROTECTED] col* 0",), ("cold 0",)],
    )


def brute_force_spans(
    texts: list[str], policy: SanitisationPolicy
) -> list[list[tuple]]:
    def generalise(term: str) -> str:
        return term[:3] + "*" * (len(term) > 3)

    terms_by_doc = [
        {word.lower() for word in re.findall(r"[^\W_]+", text)} for text in texts
    ]
    terms_by_doc = [terms | set(map(generalise, terms)) for terms in terms_by_doc]
    doc_freq = Counter(term for terms in terms_by_doc for term in terms)
    docs_by_entity = defaultdict(set)
    for doc_index, text in enumerate(texts):
        for _, start, end in find_identifiers_by_regex(text):
            docs_by_entity[text[start:end].lower()].add(doc_index)

    def is_disclosing(term: str, doc_index: int) -> bool:
        for entity_docs in (
            indices for indices in docs_by_entity.values() if doc_index in indices
        ):
            cooccurrences = [texts[i] for i in entity_docs if term in terms_by_doc[i]]
            pmi = math.log(
                len(cooccurrences) * len(texts) / (len(entity_docs) * doc_freq[term])
            )
            information_content = math.log(len(texts) / len(entity_docs))
            if (
                len(set(cooccurrences)) >= policy.min_texts
                and pmi >= information_content / policy.strictness
            ):
                return True
        return False

    all_spans = []
    for doc_index, text in enumerate(texts):
        identifier_spans = find_identifiers_by_regex(text)
        term_spans = [
            (
                (
                    "removed"
                    if is_disclosing(generalise(word[0].lower()), doc_index)
                    else "generalised"
                ),
                *word.span(),
            )
            for word in re.finditer(r"[^\W_]+", text if identifier_spans else "")
            if all(
                word.end() <= start or end <= word.start()
                for _, start, end in identifier_spans
            )
            and is_disclosing(word[0].lower(), doc_index)
        ]
        all_spans.append(identifier_spans + sorted(term_spans))
    return all_spans


def test_spans_match_brute_force_on_edge_case_rows(spark, as_if_large):
    rng = random.Random(1)
    entities = ["a@example.invalid,"] * 6 + [
        "b@example.invalid,",
        "10.1.1.1,",
        f"{CARD_NUMBER},",
    ]
    vocabulary = [f"{a}{b}x{c}" for a in "abcdef" for b in "abcdefgh" for c in "abc"]
    texts = [
        " ".join(
            rng.sample(vocabulary, 8) + rng.sample(entities, rng.randrange(3) // 2)
        )
        for _ in range(200)
    ]
    rows = make_edge_case_rows(
        [f"2468 {entities[0]}", *texts, f"{prose(1, 50_000)} 2468 {entities[0]}"]
    )
    policy = SanitisationPolicy(strictness=2)
    expected = brute_force_spans([text or "" for _, text in rows], policy)
    assert {"generalised", "removed"} <= {
        span[0] for spans in expected for span in spans
    }

    docs = with_conflicting_columns(create_documents_df(spark, rows), "spans")
    sanitised = sanitise(docs, policy)
    assert sanitised.columns == docs.columns
    assert_rows(
        sanitised.select("doc_id", "spans"), zip((row[0] for row in rows), expected)
    )
    unchanged_rows = [row for row, spans in zip(rows, expected) if not spans]
    assert_rows(
        sanitised.filter("size(spans) = 0").select("doc_id", "text"), unchanged_rows
    )


def make_contact_list_text(person_ids: range) -> str:
    return " ".join(f"name{i} box{i}@example.invalid," for i in person_ids)


@pytest.mark.parametrize("min_texts", [1, 2, 3])
def test_contact_lists_with_duplicates_match_brute_force(spark, min_texts):
    pages = [
        f"{prose(i % 7, 6)} {make_contact_list_text(range(i, i + 1))}"
        for i in range(40)
    ]
    contact_lists = [make_contact_list_text(range(30))] * 2 + [
        make_contact_list_text(range(20, 40)),
        f"{pages[0]} {pages[35]}",
    ]
    texts = [
        *pages,
        *contact_lists,
        "name3 name25 without an address",
        *map(prose, range(50, 90)),
    ]
    policy = SanitisationPolicy(strictness=1.3, min_texts=min_texts)
    expected = brute_force_spans(texts, policy)
    assert "generalised" in {span[0] for span in expected[len(pages)]}
    sanitised = sanitise(create_documents_df(spark, enumerate(texts)), policy)
    assert_rows(sanitised.select("doc_id", "spans"), enumerate(expected))


def test_contact_list_avoids_quadratic_entity_term_pairs(spark, monkeypatch):
    person_ids = range(2000)
    captured_pairs = []
    original_pairs = personal_data._pairs

    def spy_pairs(*dfs):
        captured_pairs.append(original_pairs(*dfs))
        return captured_pairs[-1]

    monkeypatch.setattr(personal_data, "_pairs", spy_pairs)
    texts = [
        make_contact_list_text(person_ids),
        *(make_contact_list_text(range(i, i + 1)) for i in person_ids),
    ]
    sanitised = sanitise(create_documents_df(spark, enumerate(texts)))
    assert sanitised.filter("doc_id = 0").first().text == " ".join(
        ["nam* [EMAIL],"] * len(person_ids)
    )
    assert captured_pairs[0].count() < 10 * len(person_ids)


def rows_with_one_repeated_address() -> list[tuple]:
    """Build rows where two terms co-occur with a repeated email, but one is common corpus-wide."""
    clean_texts = [f"station word{i} word{i + 1}" for i in range(200)]
    unique_email_texts = [
        f"box{i}@example.invalid, note{i} note{i + 1}" for i in range(50)
    ]
    shared_email_texts = [
        "kim@example.invalid, Zyxwell station",
        "station Zyxwell kim@example.invalid,",
    ]
    return make_edge_case_rows(
        [*clean_texts, *shared_email_texts, shared_email_texts[0], *unique_email_texts]
    )


def test_only_candidate_terms_are_materialized(spark, as_if_large, monkeypatch):
    captured_dfs = []
    original_materialize = personal_data.materialize

    def spy_materialize(df):
        captured_dfs.append(original_materialize(df))
        return captured_dfs[-1]

    monkeypatch.setattr(personal_data, "materialize", spy_materialize)
    personal_data.find_disclosing_terms(
        create_documents_df(spark, rows_with_one_repeated_address())
    )
    term_list_row_counts = [
        df.count() for df in captured_dfs if {"copies", "terms"} <= {*df.columns}
    ]
    doc_freq_row_counts = [
        df.count() for df in captured_dfs if df.columns == ["term", "term_docs"]
    ]
    assert term_list_row_counts == [2]
    assert max(doc_freq_row_counts) < 20


@pytest.mark.parametrize("filter_keys", [0, 1000])
def test_filter_key_limit_does_not_affect_spans(
    spark, as_if_large, monkeypatch, filter_keys
):
    monkeypatch.setattr(personal_data, "_MAX_FILTER_KEYS", filter_keys)
    rows = rows_with_one_repeated_address()
    expected = brute_force_spans([text or "" for _, text in rows], SanitisationPolicy())
    assert sum(span[0] == "removed" for spans in expected for span in spans) == 3
    sanitised = sanitise(create_documents_df(spark, rows))
    assert_rows(
        sanitised.select("doc_id", "spans"), zip((row[0] for row in rows), expected)
    )


def test_sanitise_handles_empty_table(spark):
    assert sanitise(create_documents_df(spark, [])).isEmpty()


def test_spans_match_brute_force_on_sample_data(spark, sample_folder):
    ids, texts = zip(*read_rows(sample_folder, "documents", "doc_id", "text"))
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_folder).collect()
    }
    assert len(rows_by_id) == len(ids)
    for doc_id, spans in zip(ids, brute_force_spans(list(texts), SanitisationPolicy())):
        row, formatted_spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in spans
        ]
        identifier_spans = ",".join(
            span for span in formatted_spans if span.startswith(KINDS)
        )
        assert list(row[1:5]) == [identifier_spans.count(kind) for kind in KINDS]
        assert row.base_sha256 == hashlib.sha256(identifier_spans.encode()).hexdigest()
        assert re.sub(",adjoining:[0-9:]+", "", row.spans) == ",".join(formatted_spans)
