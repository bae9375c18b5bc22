"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) combines each word's affix, character n-gram and
lexicon features with learned language transition costs. All labelled text is sharded, one model is
fitted per shard, and the parameters are averaged: see Mann et al., "Efficient Large-Scale
Distributed Training of Conditional Maximum Entropy Models", NIPS 2009. Inference takes one pass
over the texts, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from lodgelens.functions.text import has_letter, matches
from lodgelens.llm import arrays
from lodgelens.llm.corpus import sanitize_text
from lodgelens.llm.crf import Crf, SparseFeatures, fit_crf
from lodgelens.llm.tasks import (
    SLICE_BYTES,
    sum_over_partitions,
    apply_text_udf,
    slice_text_batches,
)
from lodgelens.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = "struct<lang:string,score:double,spans:array<struct<start:long,end:long,lang:string>>>"

_LETTER_CATEGORIES = "L"
_HASH_BITS = 16
_NGRAM_SIZES = (1, 2, 3)
# Sizes include the word boundary marker; the n-grams already cover shorter affixes.
_AFFIX_SIZES = (4, 5)
# Whole words are hashed into buckets, which bounds the model size for any vocabulary.
_LEXICON_BITS = 18
_NUM_FEATURES = 2**_HASH_BITS + 2**_LEXICON_BITS
_MEAN_RUN_WORDS = 16
_PASSAGE_PATTERN = r"(?s).{1,400}(?:\s|\z)|.{1,400}"
_BATCH_WORDS = 2**15
_SHARDS_PER_TASK = 16
# Oversample languages with less than this fraction of the mean text size per language.
_MIN_LANGUAGE_PRESENCE = 1 / 8


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    crf: Crf

    def identify(self, text: Column | str = "text") -> Column:
        """Return a ``PREDICTION_SCHEMA`` struct for the full text, based on the text alone.

        ``lang`` is the language with the highest expected word count, with ties broken by name, and
        ``score`` is its expected fraction of the words. ``spans`` are single-language runs, as code
        point offsets. Text that is null or has no letters returns ``und``, 0 and no spans.
        """
        # Memory scales with words * languages; larger slices have fewer distinct words per byte.
        slice_bytes = 8 * SLICE_BYTES // max(len(self.languages), 4)
        return apply_text_udf(self.predict, PREDICTION_SCHEMA, text, slice_bytes)

    def predict(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _LETTER_CATEGORIES if self.languages else "")
        marginals = self._word_marginals(words)
        text_indices = arrays.parent_indices(words.counts)
        expected_counts = np.array(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        )
        label_names = pa.array([*self.languages, UNDETERMINED], pa.string())

        labels = marginals.argmax(axis=1)
        is_span_start = arrays.is_run_start(text_indices, labels)
        text_starts = words.text_starts[text_indices[is_span_start]]
        spans = arrays.to_struct_array(
            start=words.starts[is_span_start] - text_starts,
            end=words.ends[np.roll(is_span_start, -1)] - text_starts,
            lang=label_names.take(labels[is_span_start]),
        )
        return arrays.to_struct_array(
            lang=label_names.take(
                np.where(
                    words.counts, expected_counts.argmax(axis=0), len(self.languages)
                )
            ),
            score=np.round(
                expected_counts.max(axis=0) / np.maximum(words.counts, 1), 6
            ),
            spans=arrays.to_list_array(
                np.bincount(text_indices[is_span_start], minlength=len(texts)), spans
            ),
        )

    def _word_marginals(self, words: Words) -> np.ndarray:
        """Run forward-backward over full texts, extracting features once per distinct word."""
        return self.crf.marginals(
            self.crf.potentials(_extract_distinct_word_features(words)), words.counts
        )


def fit_language_model(
    documents: DataFrame, shard_bytes: int = 4 * SLICE_BYTES
) -> LanguageModel:
    """Fit a model on the full ``text`` of every document with a non-null ``lang``.

    Each task holds about ``shard_bytes`` of text at a time. With no training examples, the model
    always predicts ``und``.
    """
    labelled = documents.filter(isnotnull("lang")).select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    bytes_by_lang = _count_bytes_by_language(labelled)
    if not bytes_by_lang:
        return LanguageModel((), Crf(np.zeros((1, _NUM_FEATURES)), np.zeros((1, 1))))
    num_shards = math.ceil(sum(bytes_by_lang.values()) / shard_bytes)
    param_sums = sum_over_partitions(
        _assign_shards(labelled, bytes_by_lang, num_shards),
        partial(_fit_shards, len(bytes_by_lang)),
    )
    weights, transitions = np.hsplit(
        param_sums.reshape(len(bytes_by_lang), -1) / num_shards, [_NUM_FEATURES]
    )
    return LanguageModel(
        tuple(bytes_by_lang), Crf(weights.astype(np.float32), transitions.copy())
    )


def _count_bytes_by_language(labelled: DataFrame) -> dict[str, int]:
    text_bytes = F.sum(when(has_letter("text"), octet_length("text")))
    sizes = labelled.groupBy("lang").agg(text_bytes).take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a column of languages?"
        )
    return {lang: size for lang, size in sorted(sizes) if size}


def _assign_shards(
    labelled: DataFrame, bytes_by_lang: dict[str, int], num_shards: int
) -> DataFrame:
    """Return ``shard``, ``label``, ``passage`` rows, with each shard contiguous in one partition.

    Passages in rare languages are replicated across shards; otherwise, shards that lack the
    language would dominate the averaged model.
    """
    min_bytes = (
        sum(bytes_by_lang.values()) / len(bytes_by_lang) * _MIN_LANGUAGE_PRESENCE
    )
    replication_factors = lit(
        [
            int(np.clip(min_bytes / size, 1, num_shards))
            for size in bytes_by_lang.values()
        ]
    )
    label = (
        (array_position(lit(list(bytes_by_lang)), col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    base_shard = pmod(xxhash64("doc_id", "place", "passage"), lit(num_shards))
    passages = (
        labelled.select("doc_id", label, posexplode(matches("text", _PASSAGE_PATTERN)))
        .toDF("doc_id", "label", "place", "passage")
        .withColumn(
            "copy", explode(sequence(lit(1), get(replication_factors, "label")))
        )
        .withColumn("shard", ((base_shard + col("copy")) % num_shards).cast("int"))
        .select("shard", "label", "passage")
    )
    num_cores = labelled.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_shards, num_cores * math.ceil(num_shards / _SHARDS_PER_TASK / num_cores)
    )
    return passages.repartitionById(num_partitions, col("shard")).sortWithinPartitions(
        "shard"
    )


def _fit_shards(languages: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Fit each shard and sum the parameters: one row per language, weights then transitions."""

    def split_batches_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(
                arrays.is_run_start(batch["shard"].to_numpy())
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
            )

    param_sums = np.zeros((languages, _NUM_FEATURES + languages), np.float32)
    for _, shard_batches in groupby(
        split_batches_by_shard(), lambda run: run["shard"][0].as_py()
    ):
        shard = pa.Table.from_batches(shard_batches)
        feature_ids, crf = _fit_shard(shard, languages)
        param_sums[:, feature_ids] += crf.weights
        param_sums[:, _NUM_FEATURES:] += crf.transitions
    return param_sums


def _fit_shard(shard: pa.Table, languages: int) -> tuple[np.ndarray, Crf]:
    """Return the feature IDs present in a shard and a CRF fitted on only those features."""
    shard = shard.sort_by([("label", "ascending"), ("passage", "ascending")])
    word_counts, occurrences, feature_counts, feature_ids = _vocabulary(
        shard["passage"]
    )
    is_used = np.zeros(_NUM_FEATURES, bool)
    is_used[feature_ids] = True
    feature_ids = (np.cumsum(is_used) - 1)[feature_ids]
    feature_offsets = arrays.lengths_to_offsets(feature_counts)

    def get_features(word_indices: np.ndarray, _: np.ndarray) -> SparseFeatures:
        distinct, codes = _dictionary_encode(occurrences[word_indices])
        selected_ids = feature_ids[
            arrays.ranges(feature_offsets[distinct], feature_counts[distinct])
        ]
        return SparseFeatures(
            len(distinct),
            arrays.parent_indices(feature_counts[distinct]),
            selected_ids,
            codes,
        )

    return np.flatnonzero(is_used), fit_crf(
        get_features,
        shard["label"].to_numpy(),
        word_counts,
        shape=(languages, is_used.sum()),
        mean_run=_MEAN_RUN_WORDS,
        epochs=2,
        most_batch_items=_BATCH_WORDS,
    )


def _vocabulary(passages: pa.ChunkedArray) -> list[np.ndarray]:
    """Build a shard's vocabulary in slices, since featurising takes many times the text's memory.

    Returns the word count per passage, the vocabulary index of each word, the feature count per
    vocabulary entry, and the concatenated feature IDs.
    """
    seen_hashes, chunks = np.empty(0, np.uint64), []
    for batch in slice_text_batches(
        pa.table({"text": passages}).to_batches(), SLICE_BYTES // 2
    ):
        words = Words.of(batch["text"], _LETTER_CATEGORIES)
        distinct, codes = _dictionary_encode(np.append(seen_hashes, words.hashes))
        occurrences = codes[len(seen_hashes) :]
        num_new_words, feature_rows, feature_ids, _ = _extract_word_features(
            words, _representative_indices(distinct, occurrences)[len(seen_hashes) :]
        )
        ids_by_word = feature_ids[np.argsort(feature_rows, kind="stable")].astype(
            np.int32
        )
        chunks.append(
            (
                words.counts,
                occurrences,
                np.bincount(feature_rows, minlength=num_new_words),
                ids_by_word,
            )
        )
        seen_hashes = distinct
    return [np.concatenate(column) for column in zip(*chunks)]


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the dictionary index of each input value."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _representative_indices(
    distinct: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Return the index of one occurrence of each distinct word, or 0 if it does not occur."""
    indices = np.zeros(len(distinct), np.int64)
    indices[occurrences] = np.arange(len(occurrences))
    return indices


def _extract_distinct_word_features(words: Words) -> SparseFeatures:
    distinct, occurrences = _dictionary_encode(words.hashes)
    return _extract_word_features(
        words, _representative_indices(distinct, occurrences)
    )._replace(occurrences=occurrences)


def _extract_word_features(words: Words, word_indices: np.ndarray) -> SparseFeatures:
    """Extract hashed n-gram, affix and lexicon features for the words at ``word_indices``."""
    padded_lengths = words.ends[word_indices] - words.starts[word_indices] + 2
    parent_indices = arrays.parent_indices(padded_lengths)
    position = arrays.ranges(0, padded_lengths)
    remaining = padded_lengths[parent_indices] - position
    characters = words.folded[
        words.starts[word_indices][parent_indices] + position - 1
    ].astype(np.uint64)
    characters[(position == 0) | (remaining == 1)] = ord(" ")

    feature_rows, feature_ids = [], []
    ngram_hashes = np.zeros(len(characters), np.uint64)
    for size in (*_NGRAM_SIZES, *_AFFIX_SIZES):
        ngram_hashes = (
            ngram_hashes ^ np.roll(characters, 1 - size)
        ) * arrays.GOLDEN_GAMMA
        is_valid = remaining >= size
        if size in _AFFIX_SIZES:
            is_valid &= (position == 0) | (remaining == size)
        feature_rows.append(parent_indices[is_valid])
        feature_ids.append(
            (ngram_hashes[is_valid] >> (64 - _HASH_BITS)).astype(np.int64)
        )

    feature_rows.append(np.arange(len(word_indices)))
    feature_ids.append(
        2**_HASH_BITS
        + (words.hashes[word_indices] >> (64 - _LEXICON_BITS)).astype(np.int64)
    )
    return SparseFeatures(
        len(word_indices), np.concatenate(feature_rows), np.concatenate(feature_ids)
    )
