"""Pre-tokenize text into the pieces that byte-level BPE encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlake.llm.words import build_character_table, to_code_points

# Each match of this pattern is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# All letters, numbers and whitespace are in the first four Unicode planes.
_CODE_POINTS = 4 << 16


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses Arrow because its tables follow the same Unicode version as the common tokenizers.
    """
    code_points = np.arange(_CODE_POINTS, dtype="<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le", "replace")))
    is_space = build_character_table(r"\s").take(code_points, mode="clip")
    masks = [
        np.array(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    ]
    return np.select([*masks, is_space], [_LETTER, _NUMBER, _SPACE], _OTHER).astype(
        np.uint8
    )


_CHAR_CLASS_TABLE = _build_character_classes()


def pretokenize(texts: pa.Array) -> pa.ListArray:
    """Return each text's ``SPLIT_PATTERN`` matches as UTF-8 bytes, vectorized over the batch."""
    joined = "".join(texts.to_pylist())
    code_points = to_code_points(joined)
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
    text_offsets = np.r_[0, pc.utf8_length(texts).to_numpy().cumsum()]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a plain space,
    # attach it to the next pre-token.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophe_offsets = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        candidates = apostrophe_offsets
        for offset, letter in enumerate(suffix, start=1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == letter]
        is_boundary[candidates + 1], is_boundary[candidates + 1 + len(suffix)] = (
            False,
            True,
        )

    char_offsets = np.flatnonzero(is_boundary)
    byte_offsets = np.r_[np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)][
        char_offsets
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
    pretokens = pa.Array.from_buffers(pa.binary(), len(char_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(char_offsets, text_offsets), pretokens
    )
