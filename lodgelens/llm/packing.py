"""Order-preserving packing of documents into training sequences with little padding.

The token stream is cut to minimize total cost: a cut at a document boundary is free, a cut at a
sentence boundary has a penalty, and each padding token costs 1. Dynamic programming finds the
optimal cuts in linear time, since the best start of a sequence is a sliding-window minimum,
maintained with a monotonic queue.

The corpus is planned in segments of whole documents, one task each, from sentence lengths alone.
Segments are based on the cumulative token count, so the result doesn't depend on the partitioning.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    substring,
    transform,
)

from lodgelens.llm import arrays
from lodgelens.llm.corpus import DOCUMENT_KEY
from lodgelens.llm.tokens import Vocabulary, tokenize
from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.ranking import with_running_weight
from lodgelens.staging import stage

# Pieces are sliced from chunks of a document to avoid copying a long document for each piece.
_SEGMENT_TOKENS = 2**15
# Snappy compresses token ids poorly: they have skewed frequencies but few long repeated runs.
_TOKEN_ID_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
    "parquet.page.size": str(2**22),
}


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties. Penalties are measured in padding tokens."""

    sequence_tokens: int = 2048
    sentence_penalty: int = 32
    # Only sentences longer than an eighth of a sequence may be split.
    truncation_penalty: int = 96
    # The last sequence of each segment may be almost empty.
    segment_tokens: int = 2**20

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.segment_tokens) < 1:
            raise ValueError("sequence_tokens and segment_tokens must be positive")
        if min(self.sentence_penalty, self.truncation_penalty) < 0:
            raise ValueError("penalties must not be negative")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows, split them into pieces and assign each to a sequence.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    binary ``ids`` in the vocabulary's dtype. It is placed at ``offset`` in ``sequence_id``.
    Sequences are numbered from 0 and filled contiguously, and every token is in exactly one piece.

    Documents are ordered by id (nulls last), then text hash. Every row is packed, even duplicates.
    Null or empty text yields only the end token, and long text spans multiple sequences.
    """
    tokenized = tokenize(documents, vocabulary).withColumn(
        "row", monotonically_increasing_id()
    )
    tokens = stage(tokenized, options=_TOKEN_ID_WRITE_OPTIONS).frame
    pieces = _plan_pieces(tokens, config).withColumn(
        "stretch", floor(col("start") / _SEGMENT_TOKENS)
    )

    def slice_ids(start: Column, length: Column) -> Column:
        token_bytes = vocabulary.dtype.itemsize
        return substring(
            "ids",
            (start * token_bytes + 1).cast("int"),
            (length * token_bytes).cast("int"),
        )

    chunks = transform(
        sequence(lit(0), col("doc_tokens") - 1, lit(_SEGMENT_TOKENS)),
        lambda start: slice_ids(start, lit(_SEGMENT_TOKENS + config.sequence_tokens)),
    )
    return (
        tokens.select("row", "doc_id", "doc_tokens", posexplode(chunks))
        .withColumnsRenamed({"pos": "stretch", "col": "ids"})
        .join(broadcast_if_small(pieces), ["row", "stretch"])
        .withColumn("ids", slice_ids(col("start") % _SEGMENT_TOKENS, col("length")))
        .select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending positions, at most ``max_length`` apart.

    The first and last positions are always included. Total padding is the sequence count times
    ``max_length`` minus the token count, so each sequence costs ``max_length`` plus the penalty at
    its end. Ties are broken in favour of filling earlier sequences.
    """
    predecessors = [0] * len(positions)
    # Monotonic queue of (cumulative cost, position, index), ascending in all three.
    candidate_starts = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while position - candidate_starts[0][1] > max_length:
            candidate_starts.popleft()
        cost, _, predecessors[i] = candidate_starts[0]
        cost += max_length + penalties[i]
        while candidate_starts[-1][0] >= cost:
            candidate_starts.pop()
        candidate_starts.append((cost, position, i))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _plan_pieces(tokens: DataFrame, config: PackingConfig) -> DataFrame:
    """Compute the piece boundaries and sequence assignments for each ``row``, without token ids."""
    sort_cols = [asc_nulls_last("doc_id"), "text_hash", "row"]
    token_counts = tokens.select(*DOCUMENT_KEY, "row", "doc_tokens")
    segment_assignments = with_running_weight(
        token_counts, [], sort_cols, col("doc_tokens")
    ).select(
        "row",
        "weight_before",
        floor(col("weight_before") / config.segment_tokens).alias("segment"),
    )

    def plan_segment(rows: pa.Table) -> pa.Table:
        return _plan_segment(rows.sort_by("weight_before"), config)

    schema = (
        "segment long, row long, start long, length long, sequence long, offset long"
    )
    segments = segment_assignments.join(
        tokens.select("row", "sentences"), "row"
    ).groupBy("segment")
    pieces = stage(segments.applyInArrow(plan_segment, schema)).frame
    sequence_counts = pieces.groupBy("segment").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    segment_offsets = with_running_weight(
        sequence_counts, [], ["segment"], col("sequences")
    )
    sequence_id = (col("weight_before") + col("sequence")).alias("sequence_id")
    return pieces.join(broadcast_if_small(segment_offsets), "segment").select(
        "row", "start", "length", sequence_id, "offset"
    )


def _plan_segment(rows: pa.Table, config: PackingConfig) -> pa.Table:
    sentence_lengths, first_sentence_indices = arrays.unpack_binary(
        rows["sentences"].combine_chunks(), "<u4"
    )
    sentence_starts = arrays.lengths_to_offsets(sentence_lengths)
    document_starts = sentence_starts[first_sentence_indices]
    positions, penalties = _find_candidate_cuts(
        sentence_starts, document_starts, config
    )
    cuts = np.array(
        find_optimal_cuts(
            positions.tolist(), penalties.tolist(), config.sequence_tokens
        )
    )

    boundaries = np.union1d(cuts, document_starts)
    piece_starts = boundaries[:-1]
    document_indices = np.searchsorted(document_starts, piece_starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, side="right") - 1
    return pa.table(
        {
            "segment": rows["segment"].take(document_indices),
            "row": rows["row"].take(document_indices),
            "start": piece_starts - document_starts[document_indices],
            "length": np.diff(boundaries),
            "sequence": sequence_indices,
            "offset": piece_starts - cuts[sequence_indices],
        }
    )


def _find_candidate_cuts(
    sentence_starts: np.ndarray, document_starts: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties. Long sentences get evenly spaced cuts."""
    lengths = np.diff(sentence_starts)
    step = max(config.sequence_tokens // 128, 1)
    cut_counts = np.append(
        np.where(lengths * 8 > config.sequence_tokens, -(-lengths // step), 1), 1
    )
    offsets_in_sentence = arrays.ranges(0, cut_counts) * step
    positions = np.repeat(sentence_starts, cut_counts) + offsets_in_sentence
    penalties = np.where(
        offsets_in_sentence, config.truncation_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, document_starts)] = 0
    return positions, penalties
