"""GPT-2 style pre-tokenization: split text into contractions, words, numbers, punctuation and whitespace.

A regex must buffer an entire pre-token to match it. This implementation decides each boundary from four characters
of lookbehind and two of lookahead, so a stream can be split at any position.
"""

import codecs

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Bytes of lookbehind and lookahead needed to decide whether a pre-token starts at a given offset.
BYTES_BEHIND, BYTES_AHEAD = 16, 8

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


class PreTokenizer:
    """Finds pre-token boundaries, computing and caching each character's class on first use."""

    def __init__(self):
        self._classes = np.zeros(0x110000, np.uint8)

    def starts(self, content: bytes, breaks: np.ndarray) -> np.ndarray:
        """Return the byte offsets where pre-tokens start in UTF-8 ``content``, whose last character may be truncated.

        Offsets in ``breaks`` are hard boundaries: they are included in the result and no context crosses them.
        """
        text, num_bytes = codecs.utf_8_decode(content)
        offsets = np.append(
            np.flatnonzero(np.frombuffer(content, np.uint8, num_bytes) & 0xC0 != 0x80),
            num_bytes,
        )
        code_points = np.frombuffer((text + "\0\0\0").encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        is_break = np.zeros(len(code_points), bool)
        is_break[[0, len(text)]] = is_break[np.searchsorted(offsets, breaks)] = True

        # Pre-tokens start at class changes not preceded by a space, and at the last whitespace before a class change.
        is_start = is_break.copy()
        is_class_change = classes[1:] != classes[:-1]
        is_start[1:] |= is_class_change & (code_points[:-1] != ord(" "))
        is_start[:-1] |= is_class_change & (classes[:-1] == _SPACE) & ~is_break[1:]
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter)) & ~is_break[matches + i]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return offsets[is_start[: len(offsets)]]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with the ``tokenizers`` library, whose Unicode version may differ from Python's."""
        classes = self._classes[code_points]
        uncached = np.unique(code_points[classes == _UNKNOWN])
        if not len(uncached):
            return classes
        self._classes[uncached] = _OTHER
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            matched_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                "".join(map(chr, uncached.tolist()))
            )
            self._classes[[ord(char) for char in matched_chars]] = char_class
        return self._classes[code_points]
