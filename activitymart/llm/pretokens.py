"""Split texts into pre-tokens, the substrings that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.pre_tokenizers import ByteLevel

from activitymart.llm.batches import list_offsets

# The split pattern used by common byte-level vocabularies, and the contractions it splits off.
STANDARD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Each character class (letter, number, other, whitespace) is identified by a sample character.
_CLASS_SAMPLES = "a1!\n"
_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Regex engines follow different Unicode versions, so each new character is classified by the
    tokenizer library itself and the result is cached.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[_char_class_cache[code_points] == 0]):
        matches = (
            sample
            for sample in _CLASS_SAMPLES
            if len(split(sample + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = ord(next(matches))
    return _char_class_cache[code_points]


def _standard_token_boundaries(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return ``STANDARD_PATTERN`` match start offsets in concatenated texts, plus the end offset."""
    classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_whitespace = classes == ord("\n")
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            match_starts = match_starts[~is_text_start[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_boundary[match_starts + 1] = False
        is_boundary[match_starts + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def pre_tokenize(texts: pa.Array, pattern: str = STANDARD_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text. The texts must not be null.

    The standard pattern uses a vectorised implementation that is several times faster than a regex.
    """
    if pattern != STANDARD_PATTERN:
        matches = map(regex.compile(pattern).finditer, texts.to_pylist())
        return pa.array(
            [[match[0] for match in text_matches] for text_matches in matches],
            pa.list_(pa.string()),
        )
    joined = "".join(texts.to_pylist())
    text_starts = list_offsets(pc.utf8_length(texts).to_numpy())
    boundaries = _standard_token_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
    )
    encoded = f"{joined} ".encode()
    char_byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    offsets = pa.py_buffer(char_byte_offsets[boundaries].astype(np.int32))
    matches = pa.StringArray.from_buffers(
        len(boundaries) - 1, offsets, pa.py_buffer(encoded)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_starts), matches)
