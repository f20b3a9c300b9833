"""Tokenize texts into words that each use a single Unicode script."""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placecast.llm import ragged

# The Unicode blocks of the major scripts, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ids start at 2 and follow the order above.
NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
_COMBINING_MARK = 255

# Odd multipliers for hashing character n-grams of length 1 to 4.
_NGRAM_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
NGRAM_ORDERS = len(_NGRAM_MULTIPLIERS)


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            table[first : last + 1] = script_id
    characters = np.arange(len(table), dtype=np.uint32).view("U1")
    table[~np.strings.isalpha(characters)] = NO_LETTER
    table[
        [cp for cp in range(0x20000) if unicodedata.category(chr(cp)).startswith("M")]
    ] = _COMBINING_MARK
    return table


class ScriptWords:
    """Lowercased words in a batch of texts. A word is a run of same-script letters and their combining marks.

    ``starts``, ``ends`` and ``text_starts`` are character offsets into the concatenated texts, and ``bounds``
    holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        # Arrow lowercases one character at a time, so character offsets are preserved.
        joined = " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        scripts = table.take(code_points)
        if (is_mark := scripts == _COMBINING_MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
            ]

        run_starts = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_runs = np.flatnonzero(scripts[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.scripts = scripts[self.starts]
        self.text_starts = 1 + ragged.lengths_to_bounds(
            pc.utf8_length(texts).to_numpy() + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self._is_letter = scripts != NO_LETTER
        self._letters = code_points * self._is_letter

    def gram_buckets(self, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket of the n-gram ending at each character.

        An n-gram is limited to one word plus the separator on either side. Additional separators map to bucket 0.
        """
        context = np.zeros_like(self._letters)
        for multiplier in _NGRAM_MULTIPLIERS:
            ngram_hashes = (context + self._letters) * multiplier
            yield ngram_hashes >> (32 - bits)
            ngram_hashes ^= ngram_hashes >> 15
            np.multiply(ngram_hashes[:-1], self._is_letter[:-1], out=context[1:])
