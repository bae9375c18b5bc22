"""Score document quality by classifying each line.

A linear-chain conditional random field labels each line good or bad using features of the line and
its neighbours: character class ratios, word lengths and repetition. All features are
language-independent. The model is fitted on a bounded sample and applied in one pass, without a
shuffle.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from lodgelens.llm import arrays
from lodgelens.llm.corpus import is_sampled
from lodgelens.llm.crf import Crf, SparseFeatures, fit_crf
from lodgelens.llm.tasks import apply_text_udf
from lodgelens.llm.words import Words, build_character_table
from lodgelens.staging import stage

ASSESSMENT_SCHEMA = (
    "struct<score:double,lines:array<struct<start:long,end:long,good:double>>>"
)

_CLASSES = _SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _PAUSE = range(
    8
)
_PUNCTUATION = {
    _STOP: ".?。？…",
    _EXCLAMATION: "!！",
    _PAUSE: ",;:'\"()-–—‘’“”«»¿¡、，",
}
_SHORT_WORD_LENGTH = 3
# Number of measures per line, and of quantization levels per measure. Line length comes first.
_MEASURES, _LEVELS = 17, 12
# Ratios are less informative for short lines, so each length band has its own weights.
_NUM_LENGTH_BANDS = 4
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_BIAS_INDEX = len(_NEIGHBOUR_OFFSETS) * _NUM_LENGTH_BANDS * _MEASURES * _LEVELS
_EXCERPT_LINES = 16
_MEAN_RUN_LINES = 8


class Lines(NamedTuple):
    """Offsets and quantized measures of the non-blank lines in a batch of texts."""

    counts: np.ndarray  # Number of lines per text.
    starts: np.ndarray  # Code point offset of each line within its text.
    lengths: np.ndarray
    levels: np.ndarray  # Shape: (lines, measures).


@dataclass(frozen=True)
class QualityModel:
    crf: Crf

    def assess(self, text: Column | str = "text") -> Column:
        """Score the full text, using no other input, and return an ``ASSESSMENT_SCHEMA`` struct.

        ``lines`` holds the probability that each non-blank line is good, and ``score`` is the
        length-weighted mean of these probabilities. A null, empty or blank text scores 0.
        """
        return apply_text_udf(self.predict, ASSESSMENT_SCHEMA, text)

    def predict(self, texts: pa.Array) -> pa.Array:
        lines = measure_lines(texts)
        potentials = self.crf.potentials(
            _extract_line_features(lines.levels, lines.counts)
        )
        good_probs = self.crf.marginals(potentials, lines.counts)[:, 1]
        text_indices = arrays.parent_indices(lines.counts)
        good_length = np.bincount(text_indices, good_probs * lines.lengths, len(texts))
        total_length = np.bincount(text_indices, lines.lengths, len(texts))
        scored_lines = arrays.to_struct_array(
            start=lines.starts,
            end=lines.starts + lines.lengths,
            good=np.round(good_probs, 6),
        )
        return arrays.to_struct_array(
            score=np.round(good_length / np.maximum(total_length, 1), 6),
            lines=arrays.to_list_array(lines.counts, scored_lines),
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_excerpts: int = 20_000
) -> QualityModel:
    """Fit a model on documents whose ``quality`` in ``labels`` is 0 or 1, joined on ``doc_id``.

    Lines inherit the label of their document. Up to ``max_excerpts`` distinct excerpts of at most
    16 lines are sampled by hash from all parts of the texts. Other label values and ids with
    conflicting labels are ignored. With no training examples, every line gets probability 0.5.
    """
    consistent_labels = stage(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = (
        consistent_labels.frame.filter(
            is_sampled(max_excerpts / max(consistent_labels.rows, 1), "doc_id")
        )
        .orderBy(xxhash64("doc_id"))
        .limit(max_excerpts)
    )
    excerpts = apply_text_udf(_split_into_excerpts, "array<binary>", "text")
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", col("label").cast("int"), explode(excerpts).alias("levels"))
        .distinct()
        .orderBy(xxhash64("doc_id", "levels"))
        .limit(max_excerpts)
        .toArrow()
    )
    levels, offsets = arrays.unpack_binary(sample["levels"].combine_chunks(), np.uint8)
    line_levels = levels.reshape(-1, _MEASURES)
    crf = fit_crf(
        lambda indices, lengths: _extract_line_features(line_levels[indices], lengths),
        sample["label"].to_numpy(),
        np.diff(offsets) // _MEASURES,
        shape=(2, _BIAS_INDEX + 1),
        mean_run=_MEAN_RUN_LINES,
    )
    return QualityModel(crf)


def measure_lines(texts: pa.Array) -> Lines:
    words = Words.of(texts)
    classes = _build_character_class_table().take(words.codes)
    ends = np.flatnonzero(words.codes == ord("\n"))
    lengths = np.diff(ends, prepend=-1) - 1
    starts = ends - lengths
    text_indices = np.searchsorted(words.text_starts, starts, side="right") - 1

    char_to_line = arrays.parent_indices(lengths + 1)
    flat_indices = char_to_line * len(_CLASSES) + classes
    class_counts = np.bincount(
        flat_indices, minlength=len(ends) * len(_CLASSES)
    ).reshape(-1, len(_CLASSES))
    class_counts[:, _SPACE] -= 1  # Exclude the trailing newline.
    last_char_indices = ends - 1 - (words.codes[ends - 1] == ord("\r"))
    measures = [
        np.log2(lengths + 1) / _LEVELS,
        *np.sqrt(class_counts.T / np.maximum(lengths, 1)),
        classes[starts] / len(_CLASSES),
        classes[last_char_indices] / len(_CLASSES),
        *_compute_word_measures(words, char_to_line[words.starts], text_indices),
    ]
    levels = np.minimum(np.array(measures).T * _LEVELS, _LEVELS - 1).astype(np.uint8)
    non_blank = class_counts[:, _SPACE] < lengths
    counts = np.bincount(text_indices[non_blank], minlength=len(texts))
    return Lines(
        counts,
        (starts - words.text_starts[text_indices])[non_blank],
        lengths[non_blank],
        levels[non_blank],
    )


def _compute_word_measures(
    words: Words, word_to_line: np.ndarray, line_to_text: np.ndarray
) -> list[np.ndarray]:
    """Compute word length and repetition measures per line, given the line index of each word."""
    word_counts = np.maximum(np.bincount(word_to_line, minlength=len(line_to_text)), 1)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line, values, len(line_to_text)) / word_counts

    def score_repetition(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(word_to_line.astype(np.uint64) << 32 | hashes >> 32)
        return np.sqrt(mean_per_line(~arrays.is_run_start(sorted_keys)))

    word_lengths = words.ends - words.starts
    previous_hashes = np.where(
        arrays.is_run_start(word_to_line), np.uint64(0), np.roll(words.hashes, 1)
    )
    bigram_hashes = previous_hashes * arrays.GOLDEN_GAMMA + words.hashes
    line_fingerprints = mean_per_line(bigram_hashes >> 40)
    order = np.lexsort((line_fingerprints, line_to_text))
    is_duplicate_line = np.empty(len(order))
    is_duplicate_line[order] = ~arrays.is_run_start(
        line_to_text[order], line_fingerprints[order]
    )
    return [
        mean_per_line(word_lengths) / _LEVELS,
        mean_per_line(word_lengths <= _SHORT_WORD_LENGTH),
        np.sqrt(mean_per_line(previous_hashes == words.hashes)),
        score_repetition(words.hashes),
        score_repetition(bigram_hashes),
        is_duplicate_line,
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    punctuation = {
        mark: char_class for char_class, marks in _PUNCTUATION.items() for mark in marks
    }

    def classify(character: str) -> int:
        if unicodedata.category(character)[0] in "LM":
            return _UPPER if character.isupper() else _LOWER
        if character.isspace():
            return _SPACE
        return _DIGIT if character.isdigit() else punctuation.get(character, _SYMBOL)

    return build_character_table(classify, np.uint8)


def _split_into_excerpts(texts: pa.Array) -> pa.Array:
    """Split each text's quantized line measures into excerpts of up to ``_EXCERPT_LINES`` lines."""
    lines = measure_lines(texts)
    excerpt_starts = np.flatnonzero(
        arrays.ranges(0, lines.counts) % _EXCERPT_LINES == 0
    )
    packed = arrays.pack_binary(
        lines.levels.ravel(), np.append(excerpt_starts, len(lines.levels)) * _MEASURES
    )
    return arrays.to_list_array(-(-lines.counts // _EXCERPT_LINES), packed)


def _extract_line_features(
    levels: np.ndarray, chain_lengths: np.ndarray
) -> SparseFeatures:
    """One-hot encode the levels of each line and its neighbours, crossed with their length band."""
    bands = levels[:, :1].astype(np.int64) * _NUM_LENGTH_BANDS // _LEVELS
    base_feature_ids = (bands * _MEASURES + np.arange(_MEASURES)) * _LEVELS + levels
    position = arrays.ranges(0, chain_lengths)
    chain_length = np.repeat(chain_lengths, chain_lengths)
    line_indices = [np.arange(len(levels))]
    feature_ids = [np.full(len(levels), _BIAS_INDEX)]
    for offset_index, offset in enumerate(_NEIGHBOUR_OFFSETS):
        valid_indices = np.flatnonzero(
            (position + offset >= 0) & (position + offset < chain_length)
        )
        line_indices.append(np.repeat(valid_indices, _MEASURES))
        feature_ids.append(
            base_feature_ids[valid_indices + offset].ravel() * len(_NEIGHBOUR_OFFSETS)
            + offset_index
        )
    return SparseFeatures(
        len(levels), np.concatenate(line_indices), np.concatenate(feature_ids)
    )
