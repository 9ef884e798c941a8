"""Test pre-tokenization, token counts and byte-level BPE against the reference libraries."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from activitymart.llm.bpe import (
    DEFAULT_RANKS,
    BytePairEncoding,
    Codec,
    RankQueue,
    encoded_documents,
)
from activitymart.llm.pretokens import STANDARD_PATTERN, pre_tokenize
from activitymart.llm.tables import tokenizer_file
from activitymart.llm.token_counts import (
    DEFAULT_TOKENIZER,
    count_tokens,
    document_token_counts,
)
from activitymart.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

EDGE_CASE_TEXT = st.text("'stremvld a1!\n\t é中", max_size=12) | st.text(max_size=12)
WHITESPACE_TEXT = st.text("the ▁\n\t<s>🙂", max_size=40) | st.text(max_size=12)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def piece_vocabulary():
    return read_vocabulary(tokenizer_file(SENTENCEPIECE_MODEL))


def make_tiktoken_encoding(ranks, pattern=STANDARD_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = map(
        bytes.split, Path(tokenizer_file(DEFAULT_RANKS)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_pre_tokens_match_reference_tokenizer(tokenizer, texts):
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [[text[start:end] for _, (start, end) in split(text)] for text in texts]
    assert pre_tokenize(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("most_common", [0, 10, 2**18])
def test_token_counts_are_exact_for_any_broadcast_size(spark, tokenizer, most_common):
    rows = make_edge_case_rows([prose(1), prose(2, 30_000), "x" * 50_000])
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "n_bytes"
    )
    token_counts = count_tokens(docs, tokenizer_file(DEFAULT_TOKENIZER), most_common)
    assert set(token_counts.columns) == set(docs.columns) - {"text"}
    assert_rows(
        token_counts.select(
            "doc_id", "n_bytes", "n_tokens", CONFLICTING_COLUMN_NAMES[0]
        ),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(tokenizer.encode(text or "")),
                "mine",
            )
            for doc_id, text in rows
        ],
    )


@settings(max_examples=500, deadline=None)
@given(text=WHITESPACE_TEXT)
def test_per_word_piece_counts_sum_to_text_token_count(
    processor, piece_vocabulary, text
):
    _, words = piece_vocabulary.split(pa.array([text]))
    assert sum(piece_vocabulary.count_pieces(words).to_pylist()) == len(
        processor.encode(text)
    )


def test_token_counts_match_sentencepiece(spark, processor):
    rows = make_edge_case_rows(
        [prose(1), prose(2, 5000), " " * 100, "<s>one</s> ▁two▁ "]
    )
    token_counts = count_tokens(
        create_documents_df(spark, rows),
        tokenizer_file(SENTENCEPIECE_MODEL),
        most_common=10,
    )
    expected = [(doc_id, len(processor.encode(text or ""))) for doc_id, text in rows]
    assert_rows(token_counts.select("doc_id", "n_tokens"), expected)


def test_count_tokens_handles_empty_table(spark):
    assert count_tokens(
        create_documents_df(spark, []), tokenizer_file(DEFAULT_TOKENIZER)
    ).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), tokenizer_file("word_bpe_49k.json")
        )


def test_token_counts_on_sample_data(spark, sample_folder, tokenizer):
    expected = [
        (doc_id, len(text.encode()), count := len(tokenizer.encode(text)), count > 512)
        for doc_id, text in read_rows(sample_folder, "documents", "doc_id", "text")
    ]
    assert_rows(document_token_counts(spark, sample_folder), expected)


@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(0, 9)) | st.none()))
def test_rank_queue_pops_in_priority_order(operations):
    queue, reference_queue = RankQueue(70_001), []
    for operation in operations:
        if operation:
            queue.push(*operation)
            reference_queue = sorted([*reference_queue, operation])
        elif reference_queue:
            assert queue.pop() == reference_queue.pop(0)
        assert bool(queue.root) == bool(reference_queue)


@settings(max_examples=200, deadline=None)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    text=st.text("ab ", max_size=40),
)
def test_bpe_merges_match_tiktoken_for_any_rank_order(merges, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + 97 * i for i, token in enumerate(merges)
    }
    (ids,) = Codec(ranks).encode(pa.array([text])).to_pylist()
    assert ids == make_tiktoken_encoding(ranks).encode_ordinary(text)


def test_custom_split_pattern_matches_tiktoken(ranks):
    pattern = r"\p{N}{1,3}|(\p{L})+|[^\p{L}\p{N}]"
    text = "In 12345 years, maybe"
    (ids,) = Codec(ranks, pattern).encode(pa.array([text])).to_pylist()
    assert ids == make_tiktoken_encoding(ranks, pattern).encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=40_000))
    rows = make_edge_case_rows(
        [prose(1), long_word, "a" * 40_000, "so and so " * 250_000]
    )
    encoding = BytePairEncoding(tokenizer_file(DEFAULT_RANKS))
    reference = make_tiktoken_encoding(ranks)
    encoded = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "ids", encoding.encode()
    )
    result = encoded.select("doc_id", "ids", encoding.decode(F.col("ids")))
    assert "Exchange" not in physical_plan(result)
    assert_rows(
        result,
        [
            (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert create_documents_df(spark, []).select(encoding.round_trip()).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"a"]], [-1], [10**6], [ranks[b"a"], None]]
    decoded = BytePairEncoding(tokenizer_file(DEFAULT_RANKS)).decode(F.col("ids"))
    df = table(spark, "at int, ids array<int>", enumerate(id_lists))
    assert_rows(
        df.select("at", decoded), enumerate([None, b"", b"a", None, None, None])
    )


def test_encoding_digests_on_sample_data(spark, sample_folder, ranks):
    reference = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in read_rows(sample_folder, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(encoded_documents(spark, sample_folder), expected)
