"""Vectorized pre-tokenization, equivalent to matching the standard BPE split pattern."""

import sys

import numpy as np
import pyarrow as pa
import regex

# The split pattern used with the public 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


class PreTokenizer:
    """Splits text at exactly the same boundaries as :data:`SPLIT_PATTERN`."""

    def __init__(self):
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.full(len(characters), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_BLANK, r"\s+"),
        ):
            for match in regex.finditer(pattern, characters):
                self._kinds[match.start() : match.end()] = char_class

    def split(self, text: str) -> pa.Array:
        """Return the pre-tokens as UTF-8 bytes, or an empty array for empty text."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        char_classes = self._kinds.take(code_points)
        is_whitespace = char_classes == _BLANK
        is_boundary = np.ones(len(code_points) + 1, bool)
        # A run of one character class includes its leading space. The last whitespace character before a
        # non-whitespace run is split from any preceding whitespace.
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:]
        for contraction in _CONTRACTION.finditer(text):
            if is_boundary[contraction.start()]:
                is_boundary[contraction.start() + 1], is_boundary[contraction.end()] = (
                    False,
                    True,
                )

        data = text.encode()
        offsets = np.flatnonzero(is_boundary)
        if len(data) > len(code_points):
            is_leading_byte = np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
            offsets = np.flatnonzero(is_leading_byte)[offsets]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
