"""Tokenisation of texts into token ids and sentence boundaries.

Most words in a corpus are repeats. Texts are split into chunks that no token spans, each worker
calls the tokenizer only for chunks missing from its cache, and Arrow concatenates the ids.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lodgelens.llm import arrays
from lodgelens.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from lodgelens.llm.tasks import SLICE_BYTES, map_batches, slice_text_batches

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 40
_CHUNKS_PER_CALL = 2048
# Latin, Greek and Cyrillic letters, which are normalised independently of adjacent characters.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_SENTENCE_END_PATTERN = "[.!?…。！？][\"')»”’]*$"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "A probe's  text, in\ntwo\t lines: 12 34\u00a0 é.\n\n  The end. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer serialised by the ``tokenizers`` library, and its end-of-document token id."""

    definition: str
    end_id: int
    # The narrowest little-endian type that fits the ids. Its maximum value is reserved for padding.
    dtype: np.dtype

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a local file from ``folder`` (default $TOKENIZER_DIR). Executors don't need it."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fits_uint16 = max(end_id, *tokenizer.get_vocab().values()) < 0xFFFF
        vocabulary = cls(
            tokenizer.to_str(), end_id, np.dtype("<u2" if fits_uint16 else "<u4")
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        encoder = CachingEncoder(vocabulary)
        probe = " ".join(
            [f"x{_TRAILING_PUNCTUATION}", encoder.letters, *added_tokens, _PROBE_TEXT]
        )
        (chunked_ids,) = encoder.encode(pa.array([probe]))["ids"].to_pylist()
        expected_ids = [*tokenizer.encode(probe, add_special_tokens=False).ids, end_id]
        if np.frombuffer(chunked_ids, vocabulary.dtype).tolist() != expected_ids:
            raise ValueError(
                f"{name} doesn't tokenise words independently of each other"
            )
        return vocabulary


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's key, token ``ids`` and token count, ``doc_tokens``.

    The ids encode the whole text without special tokens, followed by the end id; a null text gets
    only the end id. ``sentences`` holds the token count per sentence or line, as 32-bit integers.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _get_encoder(vocabulary)
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            yield {name: batch[name] for name in DOCUMENT_KEY} | encoder.encode(
                batch["text"]
            )
            pa.default_memory_pool().release_unused()

    schema = (
        "doc_id long, text_hash long, doc_tokens long, sentences binary, ids binary"
    )
    return map_batches(select_keyed_texts(documents), encode_batches, schema)


class CachingEncoder:
    """A tokenizer that caches the first chunks it encodes, which tend to be the frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._vocabulary = vocabulary
        # The cache, sorted by hash. A dict would take several times the memory of these arrays.
        self._known = pa.record_batch({"hash": [hash("")], "chunk": [""], "ids": [b""]})
        # Exclude the few letters that split a word, such as the dotted capital I once lowercased.
        self.letters = "".join(
            c for c in _PLAIN_LETTERS if len(self._pieces(f"a{c}a")) == 1
        )
        self._spelling = {ord(c): "".join(self._pieces(c)) for c in f" {self.letters}"}

    def encode(self, texts: pa.Array) -> dict:
        chunks, text_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct_chunks = encoded.dictionary
        indices = encoded.indices
        ids_by_chunk = self._ids_of(distinct_chunks).take(indices)
        ids, chunk_offsets = arrays.unpack_binary(ids_by_chunk, self._vocabulary.dtype)
        text_ends = chunk_offsets[text_offsets[1:]]

        ends_sentence = pc.match_substring_regex(
            distinct_chunks, _SENTENCE_END_PATTERN
        ).take(indices)
        has_newline = pc.match_substring(distinct_chunks, "\n").take(indices)
        is_sentence_start = np.zeros(len(ids) + 1, bool)
        is_sentence_start[
            chunk_offsets[1:][ends_sentence.to_numpy(zero_copy_only=False)]
        ] = True
        is_sentence_start[
            chunk_offsets[:-1][has_newline.to_numpy(zero_copy_only=False)]
        ] = True
        # The end id belongs to the preceding sentence.
        is_sentence_start = np.insert(is_sentence_start, text_ends, False)
        offsets = np.append(0, text_ends) + np.arange(len(texts) + 1)
        is_sentence_start[offsets] = True
        starts = np.flatnonzero(is_sentence_start)
        return {
            "doc_tokens": np.diff(offsets),
            "sentences": arrays.pack_binary(
                np.diff(starts).astype("<u4"), starts.searchsorted(offsets)
            ),
            "ids": arrays.pack_binary(
                np.insert(ids, text_ends, self._vocabulary.end_id), offsets
            ),
        }

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        cache = self._known
        hashes = np.fromiter(
            map(hash, chain.from_iterable(_iter_chunk_batches(chunks))), np.int64
        )
        indices = np.minimum(
            cache["hash"].to_numpy().searchsorted(hashes), len(cache) - 1
        )
        misses = np.flatnonzero(pc.not_equal(cache["chunk"].take(indices), chunks))
        is_plain = np.array(
            pc.match_substring_regex(chunks.take(misses), f"^ [{self.letters}]+$")
        )
        id_arrays = [cache["ids"]]
        for encode_fn, pending in (self._ask_model, misses[is_plain]), (
            self._ask,
            misses[~is_plain],
        ):
            indices[pending] = sum(map(len, id_arrays)) + np.arange(len(pending))
            for new_ids, offsets in map(
                encode_fn, _iter_chunk_batches(chunks.take(pending))
            ):
                id_arrays.append(
                    arrays.pack_binary(
                        np.array(new_ids, self._vocabulary.dtype), offsets
                    )
                )
        ids = pa.concat_arrays(id_arrays).take(indices)

        cacheable = misses[
            pc.utf8_length(chunks).to_numpy()[misses] <= _MAX_CACHED_CHUNK_LENGTH
        ]
        if len(to_cache := cacheable[: _MAX_CACHED_CHUNKS - len(cache)]):
            new_entries = pa.record_batch(
                {"hash": hashes, "chunk": chunks, "ids": ids}
            ).take(to_cache)
            self._known = pa.concat_batches([cache, new_entries]).sort_by("hash")
        return ids

    def _ask(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode the chunks and return their concatenated token ids and offsets."""
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.searchsorted(
            encoding.word_ids, np.arange(len(chunks) + 1)
        )

    def _ask_model(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words like ``_ask``, skipping the costly normalizer and pre-tokenizer."""
        tokenize_word = self._tokenizer.model.tokenize
        tokens_by_word = [
            tokenize_word(word.translate(self._spelling)) for word in words
        ]
        ids = [token.id for tokens in tokens_by_word for token in tokens]
        return ids, arrays.lengths_to_offsets(list(map(len, tokens_by_word)))

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return the encoder shared by all tasks on a worker."""
    return CachingEncoder(vocabulary)


def _iter_chunk_batches(chunks: pa.Array) -> Iterator[list[str]]:
    """Yield the chunks as Python strings, in small batches to limit memory use."""
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        yield chunks[start : start + _CHUNKS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return the chunks and the index of each text's first chunk.

    A chunk is either a word with its leading whitespace or a word's trailing punctuation.
    """
    content, text_offsets = arrays.unpack_binary(texts, np.uint8)
    spaces = np.flatnonzero(content[1:] <= ord(" ")) + 1
    spaces = spaces[np.isin(content[spaces], list(b" \r\n"))]
    prev_byte = content[spaces - 1]
    second_prev_byte = content[spaces - 2]
    after_unicode_space = (prev_byte >= 0x80) & np.isin(
        second_prev_byte, _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[(prev_byte > ord(" ")) & ~after_unicode_space]] = True
    before_punct = np.flatnonzero(
        np.isin(np.arange(256), list(_TRAILING_PUNCTUATION.encode()))[content[1:]]
    )
    is_boundary[before_punct[(content[before_punct] | 0x20) - ord("a") < 26] + 1] = (
        True  # After an ASCII letter.
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.pack_binary(content, boundaries).view(
        pa.string()
    ), boundaries.searchsorted(text_offsets)
