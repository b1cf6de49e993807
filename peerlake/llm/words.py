"""Vectorised tokenization of text batches with NumPy, avoiding per-word Python overhead."""

import numpy as np
import pyarrow.compute as pc
import regex

# All letters and digits are below this code point.
_NUM_CODE_POINTS = 0x32400
# Kana and ideographs, which are written without spaces.
_CJK_RANGE = range(0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_table(pattern: str) -> np.ndarray:
    """Build a boolean mask of the code points in a character class. Index with ``mode="clip"``."""
    table = np.zeros(_NUM_CODE_POINTS + 1, bool)
    for match in regex.finditer(f"{pattern}+", _all_characters()):
        table[match.start() : match.end()] = True
    return table


def _all_characters() -> str:
    return (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


# Maps word characters to their lowercase code points and all other characters to zero.
_CASE_FOLD_TABLE = to_code_points(pc.utf8_lower(f"{_all_characters()} ").as_py())
_CASE_FOLD_TABLE = _CASE_FOLD_TABLE * build_character_table(r"[\p{L}\p{M}\p{N}]")


class RangeHashes:
    """Compute a 64-bit polynomial hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])
        self._powers_to_end = powers[::-1]
        self._inverse = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._powers_to_end[starts]
        hashes *= self._inverse
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)


class TokenizedTexts:
    """Texts split into case-insensitive alphanumeric tokens. Each kana or ideograph is one token.

    The tokens of text ``i`` have indices from ``first[i]`` to ``first[i + 1]``, exclusive.
    """

    def __init__(self, texts: list[str]):
        folded = _CASE_FOLD_TABLE.take(
            to_code_points(f" {' '.join(texts)} "), mode="clip"
        )
        is_word_char = folded != 0
        is_non_cjk_word = is_word_char & (
            (folded < _CJK_RANGE.start) | (folded >= _CJK_RANGE.stop)
        )
        is_boundary = ~(is_non_cjk_word[:-1] & is_non_cjk_word[1:])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.characters = RangeHashes(folded)
        self.hashes = self.characters.of(self.starts, self.ends)
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self._text_starts)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, token_indices, "right") - 1

    def span(self, text_index, first_token, last_token) -> tuple:
        """Return the start and end code point offsets of an inclusive token range in its text."""
        text_start = self._text_starts[text_index]
        return self.starts[first_token] - text_start, self.ends[last_token] - text_start
