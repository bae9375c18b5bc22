"""Vectorized, sentence-aware tokenization of text batches.

Produces the same tokens as ``words_of_any_script``, whose regular expression is several times
slower. Functions that run on executors are closures, so workers don't need this library installed.
"""

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    decode,
    isnotnull,
    lower,
    lpad,
    unhex,
    when,
)

from lodgelens.functions.text import ALPHABETIC_LETTER, compose, has_letter

_SENTENCE_END_PATTERN = r"[.!?;\n。！？]"
_OTHER, _END, _ALPHABETIC, _SYLLABIC = range(4)
# No script is encoded beyond the first four Unicode planes.
_CODE_POINT_LIMIT = 0x40000
_SURROGATES = 0xD800, 0xDFFF
# Tokenizing uses tens of bytes of memory per character, so Spark's batches are sliced further.
_SLICE_BYTES = 2**21


def count_bigrams(texts: DataFrame, is_marked: Column) -> DataFrame:
    """Count the (``word``, ``following``) bigrams in ``text`` per ``language``, as ``uses``.

    ``marked_uses`` counts only the texts where ``is_marked`` is true. The last word of a sentence
    is followed by an empty sentinel token, whose own ``uses`` is the number of texts.
    """
    tokenize = _build_tokenizer()
    key_cols = ["language", "word", "following"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].dictionary_encode()
            for words, row_ids, offsets in tokenize(batch["text"]):
                encoded = words.dictionary_encode()
                # Every text starts with the empty token, so its dictionary index is 0.
                word_ids = encoded.indices.to_numpy()
                next_ids = np.where(word_ids, np.roll(word_ids, -1), 0)
                count_mask = word_ids != 0
                count_mask[offsets[:-1]] = True
                arrays = [
                    languages.indices.take(row_ids),
                    word_ids,
                    next_ids,
                    batch["marked"].take(row_ids),
                ]
                sums = (
                    pa.table(arrays, [*key_cols, "marked"])
                    .filter(count_mask)
                    .group_by(key_cols, use_threads=False)
                    .aggregate([([], "count_all"), ("marked", "sum")])
                )
                dictionaries = (
                    languages.dictionary,
                    encoded.dictionary,
                    encoded.dictionary,
                )
                keys = {
                    key: values.take(sums[key])
                    for key, values in zip(key_cols, dictionaries)
                }
                counts = {"uses": sums["count_all"], "marked_uses": sums["marked_sum"]}
                yield from pa.table(keys | counts).to_batches()

    marked_flag = when(is_marked, 1).otherwise(0).alias("marked")
    schema = (
        "language string, word string, following string, uses long, marked_uses long"
    )
    return (
        texts.filter(isnotnull("text"))
        .select("language", marked_flag, _normalized_text())
        .mapInArrow(count_partition, schema)
        .groupBy(*key_cols)
        .agg(F.sum("uses").alias("uses"), F.sum("marked_uses").alias("marked_uses"))
    )


def tokenize_with_sentence_padding(prefix: Column, gap: int) -> Column:
    """Tokenize ``text``, adding ``prefix`` to each word and ``gap`` nulls before each sentence."""
    tokenize = _build_tokenizer()

    def build_padded_terms(prefixes: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = []
        empty_string = pa.scalar("", texts.type)
        for words, row_ids, offsets in tokenize(texts.fill_null(empty_string)):
            terms = pc.binary_join_element_wise(
                prefixes.take(row_ids), words, empty_string
            )
            is_gap = pc.binary_length(words).to_numpy() == 0
            indices = np.repeat(np.arange(len(words)), np.where(is_gap, gap, 1))
            padded = terms.take(pa.array(indices, mask=is_gap[indices]))
            list_offsets = pa.array(indices.searchsorted(offsets), pa.int32())
            is_null = texts.is_null().take(row_ids[offsets[:-1]])
            chunks.append(pa.ListArray.from_arrays(list_offsets, padded, mask=is_null))
        return pa.concat_arrays(chunks)

    return arrow_udf(build_padded_terms, "array<string>")(prefix, _normalized_text())


def _normalized_text() -> Column:
    return lower(compose("text")).alias("text")


@cache
def _build_tokenizer() -> (
    Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]]
):
    """Build a tokenizer for non-null texts that emits an empty token before each sentence.

    For each slice of whole texts, it yields the tokens, their row indices and each text's offset.
    """
    class_lookup = _classify_code_points(SparkSession.active())

    def tokenize_slice(
        texts: list[str], string_type: pa.DataType
    ) -> tuple[pa.Array, np.ndarray]:
        # Prepend a sentence delimiter to each text. Spaces stop it merging with adjacent ones.
        joined = "\n " + " \n ".join(texts) + " "
        char_classes = class_lookup.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        is_boundary = char_classes == _SYLLABIC
        is_boundary |= char_classes != np.roll(char_classes, 1)
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(char_classes[boundaries] != _OTHER)
        starts = boundaries[token_indices]
        ends = np.where(
            char_classes[starts] == _END, starts, boundaries[token_indices + 1]
        )

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        char_byte_offsets = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)
        segment_offsets = char_byte_offsets[np.column_stack([starts, ends]).ravel()]
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(utf8_bytes)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(segment_offsets) - 1, buffers
        )
        words = segments.take(np.arange(0, len(segments), 2)).cast(string_type)
        return words, starts.searchsorted(
            np.cumsum([0, *(len(text) + 3 for text in texts)])
        )

    def tokenize(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*slice_starts, len(texts)]):
            words, offsets = tokenize_slice(texts[start:end].to_pylist(), texts.type)
            yield words, np.repeat(np.arange(start, end), np.diff(offsets)), offsets

    return tokenize


def _classify_code_points(spark: SparkSession) -> np.ndarray:
    """Classify each code point using Spark, since Python may use a different Unicode version."""
    character = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    char_class = (
        when(character.rlike(ALPHABETIC_LETTER), _ALPHABETIC)
        .when(has_letter(character), _SYLLABIC)
        .when(character.rlike(_SENTENCE_END_PATTERN), _END)
        .otherwise(_OTHER)
    )
    code_points = spark.range(_CODE_POINT_LIMIT).filter(
        ~col("id").between(*_SURROGATES)
    )
    classified = code_points.select("id", char_class.alias("kind")).toArrow()
    class_lookup = np.full(_CODE_POINT_LIMIT, _OTHER, np.uint8)
    class_lookup[classified["id"].to_numpy()] = classified["kind"].to_numpy()
    return class_lookup
