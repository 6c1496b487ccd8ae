"""Pre-tokenization for byte-level BPE, which only merges within a pre-token.

A pre-token is an English contraction, a run of letters, digits or other symbols with at most one
leading space, or a run of whitespace. The rules are vectorized over a whole batch of texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARK, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = _split_at_offsets(
        code_points.tobytes().decode("utf-32-le"), np.ones(len(code_points) + 1, bool)
    )
    checks = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    char_classes = np.select(
        [np.asarray(check(characters)) for check in checks.values()],
        list(checks),
        _MARK,
    )
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    char_classes[0x1C:0x20] = _MARK
    return char_classes.astype(np.uint8)


def pretokenize(
    texts: list[str], char_class_table: np.ndarray, special_tokens: Iterable[str]
) -> pa.ListArray:
    """Split each text into UTF-8 pre-tokens, keeping each of the `special_tokens` as its own."""
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or "$."
    )
    special_spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts, offsets)
        for match in pattern.finditer(text)
    ]
    hard_breaks = np.zeros(len(joined) + 1, bool)
    hard_breaks[offsets] = hard_breaks[np.array(special_spans, np.int64)] = True
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_boundary = _find_piece_boundaries(
        code_points, char_class_table[code_points], hard_breaks
    )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    list_offsets = np.searchsorted(np.flatnonzero(is_boundary), offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets, _split_at_offsets(joined, is_boundary)
    )


def _find_piece_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, hard_breaks: np.ndarray
) -> np.ndarray:
    """Mark the start of each pre-token and the end of the last. No rule crosses `hard_breaks`."""
    is_boundary = hard_breaks.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_breaks[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~hard_breaks[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_boundary[positions + 1], is_boundary[positions + len(suffix) + 1] = (
            False,
            True,
        )
    return is_boundary


def _split_at_offsets(text: str, is_boundary: np.ndarray) -> pa.StringArray:
    data = text.encode()
    char_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    offsets = char_offsets[is_boundary].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
