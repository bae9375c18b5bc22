"""Vectorised word segmentation and hashing for batches of texts.

A word is a lowercased run of letters, marks and digits. Chinese and Japanese are written
without spaces, so each of their characters is treated as a word.
"""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from lodgelens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix64,
    is_run_start,
)

# No script is encoded beyond the first four Unicode planes.
_CODE_POINT_LIMIT = 0x40000
# Inclusive code point ranges of kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))


def build_character_table(char_fn: Callable[[str], int], dtype: type) -> np.ndarray:
    """Precompute ``char_fn`` as a lookup table indexed by code point."""
    table = np.zeros(sys.maxunicode + 1, dtype)
    table[:_CODE_POINT_LIMIT] = [
        char_fn(chr(code)) for code in range(_CODE_POINT_LIMIT)
    ]
    return table


@cache
def _build_case_folding_table(categories: str) -> np.ndarray:
    return build_character_table(
        lambda c: ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0,
        np.uint32,
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, concatenated with a newline after each text."""

    codes: np.ndarray  # Code points of the concatenated texts.
    folded: np.ndarray  # Lowercased code points, with 0 outside words.
    text_starts: (
        np.ndarray
    )  # Code point offset of each text, followed by the total length.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, categories: str = "LMN") -> "Words":
        """Split non-null texts; ``categories`` are the major Unicode categories within words."""
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        folded = _build_case_folding_table(categories).take(codes)
        is_word_char = is_joinable = folded != 0
        if folded.max(initial=0) >= _UNSPACED_SCRIPT_RANGES[0][0]:
            for first, last in _UNSPACED_SCRIPT_RANGES:
                is_joinable = is_joinable & ((codes < first) | (codes > last))
        is_continuation = is_joinable & np.roll(is_joinable, 1)
        starts = np.flatnonzero(is_word_char & ~is_continuation)
        ends = np.flatnonzero(is_word_char & ~np.roll(is_continuation, -1)) + 1
        return cls(
            codes,
            folded,
            lengths_to_offsets([len(s) + 1 for s in strings]),
            starts,
            ends,
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word, normalised to be independent of its position."""
        powers = np.cumprod(np.full(len(self.folded), GOLDEN_GAMMA))
        last_power_inverse = np.uint64(pow(int(GOLDEN_GAMMA), -len(powers), 2**64))
        inverse_powers = powers[::-1][self.starts] * last_power_inverse
        powers *= self.folded
        return mix64(np.add.reduceat(powers, self.starts) * inverse_powers)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingle hashes and their count.

        A shorter text has one shingle of all its words, and a text without words has none.
        """
        # Zero-pad each text so that its shingles don't extend into the next one.
        padded_starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        padded[ranges(padded_starts[:-1], self.counts)] = self.hashes
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step - width]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingles = mix64(rolling_hashes[ranges(padded_starts[:-1], counts)])
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        text_indices = parent_indices(counts)
        is_first = is_run_start(text_indices, shingles)
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(counts)
        )
