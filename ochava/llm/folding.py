"""Vectorized case folding and punctuation normalization for Unicode text."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ochava.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into code points and offsets. Invalid bytes become U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in decoded])


class CharNormalizer:
    """Lowercases word characters and replaces all other characters with a space.

    Characters outside the Basic Multilingual Plane, such as emoji and rare ideographs, are unchanged.
    """

    def __init__(self, is_word_char: Callable[[str], bool] = str.isalnum) -> None:
        chars = map(chr, range(0x10000))
        normalized = [
            ord(char.lower()[0]) if is_word_char(char) else SPACE for char in chars
        ]
        self._table = np.array(normalized, np.uint32)

    def apply(self, code_points: np.ndarray) -> np.ndarray:
        """Normalize each code point."""
        return np.where(
            code_points < len(self._table),
            self._table.take(code_points, mode="clip"),
            code_points,
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Tokenize ``texts`` into a flat array of normalized words and their row indices."""
        code_points, offsets = decode_code_points(texts)
        normalized = self.apply(code_points).tobytes().decode("utf-32-le")
        row_texts = [normalized[start:end] for start, end in pairwise(offsets.tolist())]
        tokens = pc.ascii_split_whitespace(pa.array(row_texts, pa.string()))
        is_non_empty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        return (
            tokens.flatten().filter(is_non_empty),
            tokens.value_parent_indices().filter(is_non_empty).to_numpy(),
        )
