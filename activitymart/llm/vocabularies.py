"""Tokenizer adapters that split texts into pre-tokens and count the subword pieces in each.

A tokenizer is supported only if no piece can span two pre-tokens, so the counts add up exactly.
"""

import json
import re
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from activitymart.llm.pretokens import pre_tokenize

# SentencePiece encodes a space as "▁". A word includes its leading spaces; spaces at the end of
# the text form their own pre-token.
_MARKED_WORD = re.compile("▁*[^▁]+|▁+")


class Vocabulary(Protocol):
    """Tokenizer interface for counting. Serialised with the tasks, so executors need no file."""

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts into pre-tokens, returning their source text indices and the pre-tokens."""

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token, which is always at least one."""


@lru_cache(maxsize=2)
def _load_byte_level_model(definition: bytes):
    return Tokenizer.from_buffer(definition).model


class ByteLevelVocabulary:
    """Adapter for a byte-level ``tokenizers`` file. An added token always counts as one piece."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "Only plain byte-level .json tokenizers can be counted by pre-token."
            )
        self._definition = definition
        self._added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        if not self._added:
            matches = pre_tokenize(texts)
            return matches.value_parent_indices().to_numpy(), matches.flatten()
        segments = pc.split_pattern_regex(texts, "|".join(map(re.escape, self._added)))
        matches = pre_tokenize(segments.flatten())
        text_indices = (
            segments.value_parent_indices()
            .take(matches.value_parent_indices())
            .to_numpy()
        )
        # Every added token counts as one piece, so use the first as a placeholder for all of them.
        added_text_indices = np.repeat(
            np.arange(len(texts)), segments.value_lengths().to_numpy() - 1
        )
        pre_tokens = pa.concat_arrays(
            [matches.flatten(), pa.repeat(self._added[0], len(added_text_indices))]
        )
        return np.concatenate([text_indices, added_text_indices]), pre_tokens

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        tokenize = _load_byte_level_model(self._definition).tokenize
        to_byte_level = normalizers.ByteLevel().normalize_str
        counts = [
            1 if pre_token in self._added else len(tokenize(to_byte_level(pre_token)))
            for pre_token in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())


@lru_cache(maxsize=2)
def _load_sentencepiece_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class SentencePieceVocabulary:
    """Adapter for a SentencePiece model with word-start markers. Special tokens are plain text."""

    def __init__(self, model: bytes):
        processor = _load_sentencepiece_processor(model)
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        if processor.normalize("a") != "▁a" or not all(
            map(_MARKED_WORD.fullmatch, pieces)
        ):
            raise ValueError(
                "Only models whose pieces stay within words can be counted by word."
            )
        self._model = model

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        normalised = map(
            _load_sentencepiece_processor(self._model).normalize, texts.to_pylist()
        )
        matches = pa.array(map(_MARKED_WORD.findall, normalised), pa.list_(pa.string()))
        return matches.value_parent_indices().to_numpy(), matches.flatten()

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        encode = _load_sentencepiece_processor(self._model).encode
        # Strip the leading word-start marker: encoding adds it back unless the rest is empty.
        counts = [
            len(encode(pre_token[1:])) or 1 for pre_token in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())


def read_vocabulary(path: str) -> Vocabulary:
    """Load a ``.model`` file as a SentencePiece model, and anything else as a ``tokenizers`` file."""
    vocabulary_cls = (
        SentencePieceVocabulary
        if Path(path).suffix == ".model"
        else ByteLevelVocabulary
    )
    return vocabulary_cls(Path(path).read_bytes())
