"""Encode passages as TF-IDF vectors and compute the top singular vectors with a randomised SVD.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness", SIAM Review 2011. The passage
matrix stays distributed; only its products with a fixed-size thin matrix are collected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm import arrays
from lodgelens.llm.tasks import map_batches, sum_over_partitions, slice_text_batches
from lodgelens.llm.words import Words

PASSAGE_WORDS = 32
PASSAGE_STRIDE = PASSAGE_WORDS // 2
# Hashing words to term IDs bounds the size of every term table. One extra ID is used for padding.
_TERM_BITS = 18
PADDING_TERM = 2**_TERM_BITS
TERM_DTYPE = np.dtype(np.int32)

_OVERSAMPLING = 8
_ROUNDING_TOLERANCE = 1e-6
_CACHE_BLOCK_ELEMENTS = 2**16
_CACHE_BLOCK_PASSAGES = 2**14
# NumPy gathers rows of up to 32 bytes fastest, and a column strip that narrow fits in CPU cache.
_STRIP_WIDTH = 8
# Number of significant bits kept when rounding up a list length.
_LENGTH_BITS = 4
_TASKS_PER_CORE = 2


class Passages(NamedTuple):
    """Sliding word windows with 50% overlap; the last window is aligned to the end of its text."""

    texts: np.ndarray
    starts: np.ndarray  # Index of the first word in the flattened words of all texts.
    lengths: np.ndarray
    terms: (
        np.ndarray
    )  # One row of distinct terms per passage, padded with ``PADDING_TERM``.

    @classmethod
    def of(cls, words: Words) -> "Passages":
        last_starts = np.maximum(words.counts - PASSAGE_WORDS, 0)
        passage_counts = np.where(
            words.counts, -(-last_starts // PASSAGE_STRIDE) + 1, 0
        )
        text_indices = arrays.parent_indices(passage_counts)
        relative_starts = np.minimum(
            arrays.ranges(0, passage_counts) * PASSAGE_STRIDE, last_starts[text_indices]
        )
        starts = words.offsets[text_indices] + relative_starts
        lengths = np.minimum(words.counts, PASSAGE_WORDS)[text_indices]

        padded = np.append(
            hashes_to_terms(words.hashes),
            np.full(PASSAGE_WORDS, PADDING_TERM, TERM_DTYPE),
        )
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[starts]
        terms[np.arange(PASSAGE_WORDS) >= lengths[:, None]] = PADDING_TERM
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
        return cls(text_indices, starts, lengths, terms)

    def packed_terms(self) -> pa.Array:
        return arrays.pack_binary(
            self.terms.ravel(), np.arange(len(self.terms) + 1) * PASSAGE_WORDS
        )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TERM_BITS)).astype(TERM_DTYPE)


def unpack_terms(packed: pa.Array) -> np.ndarray:
    return arrays.unpack_binary(packed, TERM_DTYPE)[0].reshape(-1, PASSAGE_WORDS)


class TermSpace(NamedTuple):
    """IDF weights for all terms and matrix column indices for the in-vocabulary terms."""

    idf: np.ndarray
    columns: (
        np.ndarray
    )  # Indexed by term; out-of-vocabulary (OOV) terms map to the last column.

    @classmethod
    def over(cls, terms: np.ndarray, idf: np.ndarray) -> "TermSpace":
        terms = np.setdiff1d(terms, [PADDING_TERM])
        columns = np.full(PADDING_TERM + 1, len(terms), np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(idf, columns)

    def weighted(self, basis: np.ndarray) -> np.ndarray:
        """Scale each basis row by its term's IDF and append a zero row for OOV terms."""
        weights = self.idf[self.columns < self.columns[PADDING_TERM]]
        return np.vstack(
            [basis * weights[:, None], np.zeros(basis.shape[1])], dtype=np.float32
        )

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage vector, including OOV terms."""
        weights = self.idf.take(terms)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]

    def project(self, terms: np.ndarray, weighted_basis: np.ndarray) -> np.ndarray:
        """Project the L2-normalised passage vectors onto a basis."""
        return _sum_selected_rows(
            weighted_basis, self.columns.take(terms)
        ) / self.lengths(terms)


class _RowLists(NamedTuple):
    """Lists of row indices, grouped into blocks once and reused to sum rows across many strips."""

    places: np.ndarray  # Position of each list when sorted by padded length.
    blocks: list[
        tuple[int, np.ndarray]
    ]  # (start position, index matrix with one column per list)

    @classmethod
    def of(cls, rows: np.ndarray, lengths: np.ndarray, zero_row: int) -> "_RowLists":
        """Bucket lists by rounded length, padding with ``zero_row``, to limit the block count."""
        bucket_widths = 1 << np.maximum(np.frexp(lengths)[1] - _LENGTH_BITS, 0)
        padded_lengths = -(-lengths // bucket_widths) * bucket_widths
        order = np.argsort(
            padded_lengths.astype(np.min_scalar_type(padded_lengths.max())),
            kind="stable",
        )
        starts = arrays.lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        padded_lengths = padded_lengths[order]
        blocks = []
        for bucket_start, bucket_end in pairwise(
            [*np.flatnonzero(np.diff(padded_lengths, prepend=0)), len(order)]
        ):
            offsets = np.arange(padded_lengths[bucket_start])[:, None]
            lists_per_block = max(
                _CACHE_BLOCK_ELEMENTS // _STRIP_WIDTH // len(offsets), 1
            )
            for block_start in range(bucket_start, bucket_end, lists_per_block):
                block_slice = slice(
                    block_start, min(block_start + lists_per_block, bucket_end)
                )
                block = rows.take(starts[block_slice] + offsets, mode="clip")
                np.putmask(block, offsets >= lengths[block_slice], zero_row)
                blocks.append((block_start, block))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return cls(inverse_order, blocks)

    def sums(self, strip: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.places), _STRIP_WIDTH), np.float32)
        ones = np.ones(len(self.blocks[-1][1]) if self.blocks else 0, np.float32)
        for block_start, block in self.blocks:
            padded_length, num_lists = block.shape
            gathered = strip.take(block, axis=0, mode="clip").reshape(padded_length, -1)
            ones[:padded_length].dot(
                gathered, out=sums[block_start : block_start + num_lists].ravel()
            )
        return sums.take(self.places, axis=0)


def _sum_selected_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``row_indices``."""
    sums = np.zeros((len(row_indices), matrix.shape[1]), np.float32)
    block_size = -(-_CACHE_BLOCK_ELEMENTS // matrix.shape[1])
    for start in range(0, len(row_indices), block_size):
        block_sums = sums[start : start + block_size]
        for rows in row_indices[start : start + block_size].T:
            block_sums += matrix.take(rows, axis=0)
    return sums


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed passage-level IDF over the entire ``text`` column."""
    return idf_from_counts(count_passages_by_term(texts))


def count_passages_by_term(texts: DataFrame) -> np.ndarray:
    """Count the ``text`` passages containing each term; index ``PADDING_TERM`` holds the total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(PADDING_TERM + 1, np.int64)
        num_passages = 0
        for batch in slice_text_batches(batches):
            terms = Passages.of(Words.of(batch["text"])).terms
            counts += np.bincount(terms.ravel(), minlength=len(counts))
            num_passages += len(terms)
        counts[PADDING_TERM] = num_passages
        yield {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}

    partial_counts = map_batches(
        texts.select("text"), count_partition, "term int, passages long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    counts = np.zeros(PADDING_TERM + 1)
    counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    return counts


def idf_from_counts(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF weights from the output of ``count_passages_by_term``."""
    idf = np.log1p((counts[PADDING_TERM] + 1) / (counts + 1)).astype(np.float32)
    idf[PADDING_TERM] = 0
    return idf


def randomized_svd(
    rows: DataFrame, space: TermSpace, rank: int, power_steps: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage matrix's top singular values and right singular vectors (as columns).

    Each input row holds the packed ``terms`` of any number of passages. Each matrix row is one
    passage's L2-normalised TF-IDF vector, multiplied by the ``scale`` of its input row.
    """
    vocab_size = space.columns[PADDING_TERM]
    sketch = np.random.default_rng(0).standard_normal(
        (vocab_size, min(rank + _OVERSAMPLING, vocab_size))
    )
    for _ in range(max(power_steps, 1)):
        basis, _ = np.linalg.qr(sketch)
        sketch = _gram_product(rows, space, basis)
    # The Nystrom method derives a square root of A.T @ A from the last product, saving a pass.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    gram_root = (
        sketch
        @ eigenvectors
        / np.sqrt(np.maximum(eigenvalues, eigenvalues[-1] * _ROUNDING_TOLERANCE or 1))
    )
    singular_vectors, singular_values, _ = np.linalg.svd(gram_root, full_matrices=False)
    return singular_values[:rank], singular_vectors[:, :rank]


def _gram_product(rows: DataFrame, space: TermSpace, basis: np.ndarray) -> np.ndarray:
    """Compute A.T @ A @ basis for distributed matrix A, summing partial results in a shuffle."""
    multiply_partition = partial(_partial_gram_product, space, space.weighted(basis))
    # Each task emits a full basis-sized matrix, so cap the task count regardless of input size.
    max_tasks = rows.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
    return sum_over_partitions(rows, multiply_partition, max_tasks).reshape(basis.shape)


def _partial_gram_product(
    space: TermSpace, weighted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Compute one partition's contribution to ``_gram_product`` in narrow column strips."""
    padded = np.pad(weighted, [(0, 0), (0, -weighted.shape[1] % _STRIP_WIDTH)])
    strips = padded.reshape(len(padded), -1, _STRIP_WIDTH).swapaxes(0, 1).copy()
    acc = np.zeros(strips[:, :-1].shape)
    for batch in batches:
        terms, scales = _unpack_passages(batch)
        for start in range(0, len(terms), _CACHE_BLOCK_PASSAGES):
            block_slice = slice(start, start + _CACHE_BLOCK_PASSAGES)
            factors = np.square(scales[block_slice] / space.lengths(terms[block_slice]))
            _accumulate_products(
                space.columns.take(terms[block_slice]), factors, strips, acc
            )
    return space.weighted(np.hstack(acc)[:, : weighted.shape[1]])[:-1]


def _accumulate_products(
    columns: np.ndarray, factors: np.ndarray, strips: np.ndarray, acc: np.ndarray
) -> None:
    """Sum each passage's ``strips`` rows, scale by its factor and add to those rows of ``acc``."""
    num_passages = len(columns)
    vocab_size = acc.shape[1]
    group_ids, columns = _find_shared_entries(columns, vocab_size)
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(2 * num_passages)), kind="stable"
    )
    columns_by_group = _RowLists.of(
        columns[order], np.bincount(group_ids, minlength=2 * num_passages), vocab_size
    )
    groups_by_column = _RowLists.of(
        group_ids, np.bincount(columns, minlength=vocab_size), 2 * num_passages
    )
    factors = factors.repeat(_STRIP_WIDTH, axis=1)
    # One row per group (a single passage or an adjacent pair), plus a zero row for padding.
    group_values = np.zeros((2 * num_passages + 1, _STRIP_WIDTH), np.float32)
    for strip, strip_acc in zip(strips, acc):
        sums, pair_sums = np.split(columns_by_group.sums(strip), 2)
        sums += pair_sums
        sums[1:] += pair_sums[:-1]
        scaled = np.multiply(sums, factors, out=group_values[:num_passages])
        np.add(scaled[:-1], scaled[1:], out=group_values[num_passages:-2])
        strip_acc += groups_by_column.sums(group_values)


def _find_shared_entries(
    columns: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and column index of each entry below ``vocab_size``, sorted by column.

    Passages overlap, so most entries appear in two consecutive rows; these are emitted once. The
    group ID is ``i`` for row ``i`` alone, or ``i + len(columns)`` for rows ``i`` and ``i + 1``.
    """
    row_bits = len(columns).bit_length()
    key_dtype = np.min_scalar_type((vocab_size + 1) << row_bits)
    keys = (
        columns.astype(key_dtype) << row_bits
        | np.arange(len(columns), dtype=key_dtype)[:, None]
    ).ravel()
    keys.sort()
    keys = keys[: np.count_nonzero(columns < vocab_size)].astype(np.intp)
    run_lengths = np.diff(np.flatnonzero(np.diff(keys, prepend=-2, append=-2) != 1))
    # Pair up consecutive rows that share a column; the last row of an odd-length run is unpaired.
    entries_per_run = (run_lengths + 1) // 2
    keys = keys[arrays.lengths_to_offsets(run_lengths)[:-1]].repeat(
        entries_per_run
    ) + 2 * arrays.ranges(0, entries_per_run)
    group_ids = (keys & (2**row_bits - 1)) + len(columns)
    group_ids[np.cumsum(entries_per_run) - 1] -= (run_lengths & 1) * len(columns)
    return group_ids, keys >> row_bits


def _unpack_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch into one row of terms and one scale per passage."""
    terms, offsets = arrays.unpack_binary(batch["terms"], TERM_DTYPE)
    scales = np.repeat(batch["scale"].to_numpy(), np.diff(offsets) // PASSAGE_WORDS)
    return terms.reshape(-1, PASSAGE_WORDS), scales.astype(np.float32)[:, None]
