"""Detect benchmark contamination in documents, including paraphrases and partial quotes.

1. Split items and documents into passages, weighted by corpus-wide IDF.
2. Build a latent space from a randomised SVD of the item passages and all corpus passages.
3. Retrieve candidate item passages for each corpus passage by cosine similarity. An upper bound
   prunes passages before exact similarities are computed, so no candidate is lost.
4. Flag a candidate as a leak if the word-level longest common subsequence (LCS) covers most of the
   item passage. A lower threshold applies when the item's answer appears nearby.

Steps 3 and 4 run in one pass over the texts, which are never shuffled. Each index covers a
fixed-size block of item passages and each pass uses a fixed number of indexes, which bounds the
task payload regardless of benchmark size. Step 2 takes one pass over the texts per index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lodgelens.llm import arrays
from lodgelens.llm import latent_space as latent
from lodgelens.llm.corpus import (
    DOCUMENT_KEY,
    join_decisions,
    select_keyed_texts,
    sanitize_text,
)
from lodgelens.llm.latent_space import PASSAGE_WORDS, Passages, TermSpace
from lodgelens.llm.tasks import map_batches, slice_text_batches
from lodgelens.llm.words import Words
from lodgelens.operators.joins import broadcast_if_small
from lodgelens.operators.ranking import greatest_per_key, with_running_weight
from lodgelens.staging import WriteResult, stage

# Shorter items match by chance. A shorter LCS only counts if it covers the whole item.
LEAST_ITEM_WORDS, LEAST_COMMON_WORDS = 5, 8
# Number of trailing words used to match an answer. Falls back to the item text if there is none.
ANSWER_WORDS = 4

_CORPUS_TERM_COUNT = 4096
_INDEXES_PER_PASS = 8
_PROBE_GROUPS = 16
# Well above any floating-point error that could push a cosine past its upper bound.
_BOUND_TOLERANCE = 1e-3
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, end long, "
    "cosine double, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    rank: int = 128
    # Maximum number of item passages per index.
    block_passages: int = 512
    # Candidate threshold, relative to the cosine of an exact copy of the item passage.
    least_cosine: float = 0.3
    # Leak thresholds: fraction of the item passage matched, by both word count and IDF weight.
    least_overlap: float = 0.6
    least_overlap_with_answer: float = 0.4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_hash``) and leaked ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and an optional column named by ``answer``. Each row
    describes the best match: its ``cosine``, its ``overlap`` from 0 to 1, whether the answer is
    nearby (``has_answer``), and the ``start`` and ``end`` code point offsets of its region.

    Case and punctuation are ignored. Null or empty texts never match, nor do items that are null or
    shorter than five words. Duplicate documents or items are reported once.
    """
    texts = select_keyed_texts(documents)
    items = stage(_build_item_passages(benchmark, answer))
    leak_dfs = [documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    if not items.rows:
        return leak_dfs[0]
    counts = latent.count_passages_by_term(texts)
    index_iter = (
        _Index.build(b, texts, counts, search)
        for b in _split_into_blocks(items, search.block_passages)
    )
    while indexes := list(islice(index_iter, _INDEXES_PER_PASS)):
        leak_dfs.append(
            stage(
                map_batches(texts, partial(_scan_for_leaks, indexes), _LEAK_SCHEMA)
            ).frame
        )
    return greatest_per_key(
        reduce(DataFrame.union, leak_dfs), [*DOCUMENT_KEY, "item_id"], ["overlap"]
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    contaminated_keys = (
        find_leaks(documents, benchmark, answer, search)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_decisions(
        documents, broadcast_if_small(contaminated_keys), "left_anti"
    ).select("row.*")


def weighted_lcs(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the maximum common subsequence weight for each row of item word weights."""
    matches = item[:, None] == text
    scores = np.zeros((len(weights), len(text) + 1))
    for word_idx in np.flatnonzero(matches.any(axis=1)):
        extended = scores[:, :-1] + weights[:, word_idx, None] * matches[word_idx]
        np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1]


def _build_item_passages(benchmark: DataFrame, answer: str | None) -> DataFrame:
    def split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            answers = Words.of(batch["answer"])
            passages = Passages.of(words)
            suffix_lengths = np.minimum(answers.counts, ANSWER_WORDS)
            yield {
                "item_id": batch["item_id"].take(passages.texts),
                "item_words": words.counts[passages.texts],
                "terms": passages.packed_terms(),
                "words": _pack_word_hashes(words, passages.starts, passages.lengths),
                "answer": _pack_word_hashes(
                    answers, answers.offsets[1:] - suffix_lengths, suffix_lengths
                ).take(passages.texts),
            }

    answer_col = col(answer).cast("string") if answer else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        sanitize_text(coalesce(answer_col, "text")).alias("answer"),
    )
    schema = "item_id long, item_words long, terms binary, words binary, answer binary"
    passages = map_batches(items, split_into_passages, schema)
    return passages.filter(col("item_words") >= LEAST_ITEM_WORDS).distinct()


def _pack_word_hashes(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.pack_binary(
        words.hashes[arrays.ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )


def _split_into_blocks(items: WriteResult, block_size: int) -> list[DataFrame]:
    if items.rows <= block_size:
        return [items.frame]
    numbered_items = stage(
        with_running_weight(items.frame, [], items.frame.columns, lit(1))
    ).frame
    block_starts = range(0, items.rows, block_size)
    return [
        numbered_items.filter(col("weight_before").between(n, n + block_size - 1))
        for n in block_starts
    ]


def _union_passages(
    block: DataFrame, texts: DataFrame, corpus_scale: float
) -> DataFrame:
    """Return the packed ``terms`` and ``scale`` of all passages in the block and the corpus."""

    def pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            item_terms = b"".join(batch["terms"].drop_null().to_pylist())
            corpus_terms = Passages.of(Words.of(batch["text"])).terms.tobytes()
            yield {"terms": [item_terms, corpus_terms], "scale": [1.0, corpus_scale]}

    items = block.select("terms", lit("").alias("text")).coalesce(1)
    combined = items.unionByName(texts.select("text"), allowMissingColumns=True)
    return map_batches(combined, pack_passages, "terms binary, scale double")


class _ItemPassage(NamedTuple):
    item_id: int | None
    item_words: int
    words: np.ndarray
    answer: bytes


class _Leak(NamedTuple):
    item_id: int | None
    start: int
    end: int
    cosine: float
    overlap: float
    has_answer: bool


@dataclass(frozen=True)
class _Index:
    """Latent-space search index over a block of item passages."""

    passages: list[_ItemPassage]
    space: TermSpace
    basis: np.ndarray
    # One column per passage, scaled so that its dot product with the passage's embedding is 1.
    probes: np.ndarray
    # Upper bound on each basis row's contribution to a cosine, per probe group.
    ceilings: np.ndarray
    search: LeakSearchConfig

    @classmethod
    def build(
        cls,
        block: DataFrame,
        texts: DataFrame,
        counts: np.ndarray,
        search: LeakSearchConfig,
    ) -> "_Index":
        table = block.toArrow().sort_by(
            [("item_id", "ascending"), ("words", "ascending")]
        )
        terms = latent.unpack_terms(table["terms"].combine_chunks())
        idf = latent.idf_from_counts(counts)
        frequent_terms = np.argsort(idf, kind="stable")[:_CORPUS_TERM_COUNT]
        space = TermSpace.over(np.union1d(terms, frequent_terms), idf)
        # Cap the total corpus weight at that of the items so it does not dominate the SVD.
        corpus_scale = math.sqrt(
            len(table) / max(counts[latent.PADDING_TERM], len(table))
        )
        rows = _union_passages(block, texts, corpus_scale)
        basis = space.weighted(latent.randomized_svd(rows, space, search.rank)[1])
        embeddings = space.project(terms, basis)
        probes = embeddings.T / np.square(embeddings).sum(axis=1)
        probe_groups = np.array_split(probes, min(_PROBE_GROUPS, len(table)), axis=1)
        # A zero embedding yields a NaN probe; fmax keeps it from propagating to the group's bound.
        upper_bounds = np.column_stack(
            [np.fmax.reduce(basis @ group, axis=1) for group in probe_groups]
        )
        passages = [
            _ItemPassage(**row | {"words": np.frombuffer(row["words"], np.uint64)})
            for row in table.select(_ItemPassage._fields).to_pylist()
        ]
        return cls(passages, space, basis, probes, upper_bounds, search)

    def best_leaks(
        self, words: Words, passages: Passages
    ) -> dict[tuple[int, int | None], _Leak]:
        """Return the best leak per (text index, item ID), verifying the highest cosines first."""
        upper_bounds = self.space.project(passages.terms, self.ceilings)
        may_match = (upper_bounds >= self.search.least_cosine - _BOUND_TOLERANCE).any(
            axis=1
        )
        passages = Passages(*(field[may_match] for field in passages))
        cosines = self.space.project(passages.terms, self.basis) @ self.probes
        candidates = np.flatnonzero(cosines >= self.search.least_cosine)
        candidates = candidates[np.argsort(-cosines.ravel()[candidates], kind="stable")]
        best_by_key: dict[tuple[int, int | None], _Leak] = {}
        for passage_idx, item_idx in zip(*np.divmod(candidates, len(self.passages))):
            text_idx = int(passages.texts[passage_idx])
            item = self.passages[item_idx]
            current_best = best_by_key.get((text_idx, item.item_id))
            if current_best is None or current_best.overlap < 1:
                cosine = cosines[passage_idx, item_idx]
                leak = self._verify(
                    words, text_idx, passages.starts[passage_idx], item, cosine
                )
                if leak and (
                    current_best is None or leak.overlap > current_best.overlap
                ):
                    best_by_key[text_idx, item.item_id] = leak
        return best_by_key

    def _verify(
        self,
        words: Words,
        text_idx: int,
        passage_start: int,
        item: _ItemPassage,
        cosine: float,
    ) -> _Leak | None:
        def get_context_window(margin: int) -> slice:
            start, end = words.offsets[text_idx : text_idx + 2]
            return slice(
                max(passage_start - margin, start),
                min(passage_start + PASSAGE_WORDS + margin, end),
            )

        window = get_context_window(len(item.words))
        weights = np.array(
            [
                np.ones(len(item.words)),
                self.space.idf[latent.hashes_to_terms(item.words)],
            ]
        )
        lcs_scores = weighted_lcs(item.words, words.hashes[window], weights)
        overlap = round((lcs_scores / weights.sum(axis=1)).min(), 6)
        if lcs_scores[0] < min(LEAST_COMMON_WORDS, len(item.words)):
            return None
        context_hashes = words.hashes[
            get_context_window(item.item_words + PASSAGE_WORDS)
        ]
        has_answer = bool(item.answer) and item.answer in context_hashes.tobytes()
        min_overlap = (
            self.search.least_overlap_with_answer
            if has_answer
            else self.search.least_overlap
        )
        if overlap < min_overlap:
            return None
        text_start = words.text_starts[text_idx]
        start = words.starts[window][0] - text_start
        end = words.ends[window][-1] - text_start
        return _Leak(
            item.item_id, start, end, round(float(cosine), 3), overlap, has_answer
        )


def _scan_for_leaks(
    indexes: list[_Index], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        passages = Passages.of(words)
        for index in indexes:
            if leaks := index.best_leaks(words, passages):
                text_indices = [text_idx for text_idx, _ in leaks]
                leak_columns = dict(zip(_Leak._fields, zip(*leaks.values())))
                yield {
                    name: batch[name].take(text_indices) for name in DOCUMENT_KEY
                } | leak_columns
