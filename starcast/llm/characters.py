"""Vectorized character classification, normalization and tokenization with NumPy and Arrow."""

import unicodedata
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Order matters: letters come first, then the other word characters.
SMALL, CAPITAL, MARK, DIGIT, PUNCTUATION, OTHER = range(6)
SPACE = ord(" ")

_CHAR_CLASS_BY_CATEGORY = {
    "L": SMALL,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": PUNCTUATION,
}
# Unicode has no letters, digits or punctuation beyond its first four planes.
_LOOKUP_TABLE_SIZE = 0x40000


class TokenizedTexts(NamedTuple):
    """Tokens of a batch of texts, in order, each as a text index and a ``vocabulary`` index."""

    text_no: np.ndarray
    term_no: np.ndarray
    vocabulary: pa.Array


def code_points(text: bytes) -> np.ndarray:
    """Decode UTF-8 to an array of code points. Invalid bytes become the replacement character."""
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)


def classify_chars(codepoints: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _char_class_table().take(codepoints, mode="clip")


def normalize_chars(codepoints: np.ndarray, last_kind: int = DIGIT) -> np.ndarray:
    """Lowercase characters in classes up to ``last_kind`` and replace all others with spaces."""
    return _normalization_table(last_kind).take(codepoints, mode="clip")


def tokenize_words(texts: Iterable[np.ndarray]) -> TokenizedTexts:
    """Tokenize code point arrays into lowercase runs of letters, marks and digits."""
    normalized = pa.array(
        [str(normalize_chars(codepoints), "utf-32-le") for codepoints in texts],
        pa.string(),
    )
    token_lists = pc.ascii_split_whitespace(normalized)
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    return TokenizedTexts(
        text_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


@cache
def _char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(_LOOKUP_TABLE_SIZE)))
    char_classes = (
        CAPITAL if c == "Lu" else _CHAR_CLASS_BY_CATEGORY.get(c[0], OTHER)
        for c in categories
    )
    return np.fromiter(char_classes, np.uint8)


@cache
def _normalization_table(last_kind: int) -> np.ndarray:
    lowercase = np.fromiter(
        (ord(chr(codepoint).lower()[0]) for codepoint in range(_LOOKUP_TABLE_SIZE)),
        np.uint32,
    )
    return np.where(_char_class_table() <= last_kind, lowercase, np.uint32(SPACE))
