"""Unicode script lookup, and batch tokenization of texts into words (runs of letters in the same script)."""

import sys
import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.arrays import lengths_to_offsets, ranges, run_start_mask

# Inclusive code point ranges of each script's Unicode blocks. All remaining letters map to the script 'other'.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# A script's ID is its index in this tuple. ID 0 is reserved for non-letters.
SCRIPTS = ("none", "other", *SCRIPT_RANGES)

# These scripts are written without spaces, so each letter counts as a word.
_UNSPACED_SCRIPTS = ("thai", "kana", "han")

# Placeholder ID for combining marks (accents, vowel signs), which inherit the script of the preceding letter.
_COMBINING_MARK = len(SCRIPTS)

# Code points at or above this are caseless and include no combining marks that form part of a word.
_FIRST_CASELESS_CODE_POINT = 0x20000


class ScriptWords(NamedTuple):
    """Concatenated lowercase code points, each word's script and span, and per-text code point and word offsets."""

    points: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    point_offsets: np.ndarray
    word_offsets: np.ndarray

    def spelt(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the concatenated code points of the selected words, with each word zero-terminated."""
        sizes = self.lengths[selection] + 1
        code_points = self.points[ranges(self.starts[selection], sizes)]
        code_points[np.cumsum(sizes) - 1] = 0
        return code_points

    def pieces(self, chunk_size: int) -> list["ScriptWords"]:
        """Split the words into ordered chunks of about ``chunk_size`` code points. Each keeps the batch's offsets."""
        boundaries = [
            *np.flatnonzero(run_start_mask(self.starts // chunk_size)),
            len(self.starts),
        ]
        chunks = (slice(start, stop) for start, stop in pairwise(boundaries))
        return [
            self._replace(
                scripts=self.scripts[chunk],
                starts=self.starts[chunk],
                lengths=self.lengths[chunk],
            )
            for chunk in chunks
        ]


class CodePointTables:
    """Script and lowercase lookup tables over all code points, built once per task."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = self._lower.view("<U1")
        self._script = np.full(len(characters), SCRIPTS.index("other"), np.uint8)
        for name, blocks in SCRIPT_RANGES.items():
            for first, last in blocks:
                self._script[first : last + 1] = SCRIPTS.index(name)
        self._script *= np.strings.isalpha(characters)
        self._script[
            [
                cp
                for cp in range(_FIRST_CASELESS_CODE_POINT)
                if unicodedata.category(chr(cp))[0] == "M"
            ]
        ] = _COMBINING_MARK
        self._is_unspaced = np.isin(SCRIPTS, _UNSPACED_SCRIPTS)
        for cp in np.flatnonzero(
            np.strings.isupper(characters[:_FIRST_CASELESS_CODE_POINT])
        ):
            self._lower[cp] = ord(chr(cp).lower()[0])

    def words(self, texts: pa.Array) -> ScriptWords:
        """Tokenize a batch of texts into words. The batch must not contain nulls."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        script_ids = self._script.take(code_points)
        if (is_mark := script_ids == _COMBINING_MARK).any():
            script_ids = script_ids[
                np.maximum.accumulate(np.where(is_mark, -1, np.arange(len(script_ids))))
            ]

        boundaries = np.flatnonzero(
            run_start_mask(script_ids) | self._is_unspaced.take(script_ids) & ~is_mark
        )
        is_word = script_ids[boundaries] > 0
        starts = boundaries[is_word]
        lengths = np.diff(boundaries, append=len(script_ids))[is_word]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        lowercased = self._lower.take(code_points)
        return ScriptWords(
            lowercased,
            script_ids[starts],
            starts,
            lengths,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )
