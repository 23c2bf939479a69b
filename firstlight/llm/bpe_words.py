r"""Pre-tokenization: split a batch of texts into words that byte-level BPE encodes independently.

Words are the matches of this pattern, computed with vectorized operations on character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import Regex, pre_tokenizers

_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class WordSplitter:
    """Splits texts into words. Each token in `specials` is both a word and a delimiter."""

    def __init__(self, specials: Collection[bytes]) -> None:
        special_patterns = map(re.escape, sorted(specials, key=len, reverse=True))
        self._special = re.compile(b"|".join(special_patterns) or rb"\A(?!)")
        self._removers = {
            char_class: pre_tokenizers.Split(Regex(pattern), "removed")
            for char_class, pattern in _CLASS_PATTERNS.items()
        }
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._learn(np.arange(256))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word start offsets for the UTF-8 texts at `offsets`, plus the final end offset."""
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._special.finditer(data.data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
        classes = self._classes_of(data)

        # A word starts where the character class changes, but includes one leading ASCII space.
        class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= class_changes & (data[:-1] != ord(" "))
        # Split off the last character of a whitespace run if more text follows.
        last_spaces = np.flatnonzero(class_changes & (classes[:-1] == _SPACE))
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[data[matches + i] == contraction[i]]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._classes[code_points] == _UNKNOWN]))
        widths = 1 + np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, "right")
        classes[non_ascii] = np.repeat(self._classes[code_points], widths)
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache code points via `tokenizers`, as classes vary by Unicode version."""
        self._classes[code_points] = _OTHER
        for char_class, remover in self._removers.items():
            members = [
                code
                for code in code_points.tolist()
                if not remover.pre_tokenize_str(chr(code))
            ]
            self._classes[members] = char_class
