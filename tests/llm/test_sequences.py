"""Round-trip tests for tokenizing, packing and sharding, with cuts verified by brute force."""

import random
import zlib
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lodgelens.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from lodgelens.llm.queries import END_ID, TOKENIZER_FILE, packed_pieces
from lodgelens.llm.shards import permute, read_sequences, shard_name, write_shards
from lodgelens.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import tuples

SMALL_PACKING_CONFIG = PackingConfig(sequence_tokens=256, segment_tokens=5_000)
FRAGMENTS = [
    *"aÉß1.!' \n\r\t\0\x1f\x85\xa0 　́漢😀Σ",
    "'s",
    " Word",
    "$",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, END_ID)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(80)]
    texts += [generate_text(rng, 4_000), " ".join(words(rng, 2_000)), "漢" * 1_000]
    return [*zip(rng.sample(range(10**15), len(texts)), texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def pieces(spark, rows, vocabulary):
    return pack_documents(documents(spark, rows), vocabulary, SMALL_PACKING_CONFIG)


def assemble_sequences(pieces):
    sequences = {}
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        ids = sequences.setdefault(piece.sequence_id, [])
        assert piece.offset == len(ids)
        ids += np.frombuffer(piece.ids, "<u2").tolist()
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    vocabulary = Vocabulary.load(name, END_ID)
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = CachingEncoder(vocabulary)
    for count in (1, 1, 2, 3_000):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(count)]
        texts += [f"x a{chr(code)}a {chr(code)}." for code in range(count - 1)]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        for text, ids, sentence_lengths in zip(
            texts, encoded["ids"], encoded["sentences"], strict=True
        ):
            expected = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
            assert np.frombuffer(ids.as_py(), "<u2").tolist() == expected
            assert np.frombuffer(sentence_lengths.as_py(), "<u4").sum() == len(expected)


def test_sentences_end_at_terminal_punctuation_and_line_breaks(vocabulary):
    (sentence_lengths,) = CachingEncoder(vocabulary).encode(
        pa.array(['a b. c "d!" e\nf 1.5 g.'])
    )["sentences"]
    assert np.frombuffer(sentence_lengths.as_py(), "<u4").tolist() == [3, 4, 1, 7]


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng = random.Random(3)
    for _ in range(200):
        positions = np.cumsum(
            [0, *rng.choices(range(1, 11), k=rng.randint(1, 9))]
        ).tolist()
        penalty = {position: rng.choice([0, 3, 12]) for position in positions}

        def compute_cost(cuts):
            fits = all(end - start <= 10 for start, end in pairwise(cuts))
            padding = sum(10 - (end - start) for start, end in pairwise(cuts))
            return (
                padding + sum(penalty[cut] for cut in cuts[1:])
                if fits
                else float("inf")
            )

        interior = positions[1:-1]
        subsets = (
            subset
            for count in range(len(interior) + 1)
            for subset in combinations(interior, count)
        )
        cuts = find_optimal_cuts(positions, list(penalty.values()), 10)
        assert (cuts[0], cuts[-1]) == (0, positions[-1])
        assert compute_cost(cuts) == min(
            compute_cost([0, *subset, positions[-1]]) for subset in subsets
        )


def test_sequences_contain_every_token_once_in_document_order(pieces, rows, ids_of):
    sequences = assemble_sequences(pieces)
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 256
    assert sum(map(len, sequences.values())) > 0.92 * 256 * len(sequences)

    restored = []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            restored.append((piece.doc_id, piece.doc_tokens, []))
        assert (
            piece.start == len(restored[-1][2])
            and piece.length * 2 == len(piece.ids) > 0
        )
        restored[-1][2].extend(np.frombuffer(piece.ids, "<u2").tolist())
    expected = [(doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    sort_keys = [(doc_id is None, doc_id or 0) for doc_id, _, _ in restored]
    assert sort_keys == sorted(sort_keys)


def test_packing_is_independent_of_input_order_and_partitioning(
    spark, pieces, rows, vocabulary
):
    repacked = pack_documents(
        documents(spark, rows[::-1]).coalesce(1), vocabulary, SMALL_PACKING_CONFIG
    )
    assert tuples(repacked) == tuples(pieces)


def test_prose_is_split_at_sentence_boundaries_and_checksummed_as_uint32(spark, ids_of):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(40)]
    packed = packed_pieces(documents(spark, enumerate(texts))).collect()
    for piece in packed:
        ids = ids_of(texts[piece.doc_id])[piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4")) and ids[
            -1
        ] in ids_of(".")
    assert len(packed) > len(texts)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_slots_form_a_permutation(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(10_000)
    slots = permute(indices, 10_000, "a")
    for other in (indices, np.roll(slots, 1), permute(indices, 10_000, "b")):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.04
    assert permute(indices[77:80], 10_000, "a").tolist() == slots[77:80].tolist()
    assert 0 <= permute(np.array([2**62]), 2**62 + 1, "a")[0] <= 2**62


def test_shards_round_trip_sequences_from_any_start_slot(pieces, vocabulary, tmp_path):
    output_dir = str(tmp_path / "100% of the shards")
    sequences = assemble_sequences(pieces)
    index = write_shards(
        pieces, output_dir, vocabulary.dtype, "key", 256, shard_sequences=100
    )
    entries = index.orderBy("slot").collect()
    slots = permute(np.arange(len(sequences)), len(sequences), "key")
    assert [entry.sequence_id for entry in entries] == np.argsort(slots).tolist()
    expected = [sequences[entry.sequence_id] for entry in entries]
    for slot in (0, 99, 100, 137, len(expected), len(expected) + 7):
        assert [ids.tolist() for ids in read_sequences(output_dir, slot)] == expected[
            slot:
        ]
    for entry in entries:
        stored_bytes = (Path(output_dir) / shard_name(entry.shard)).read_bytes()[
            entry.byte_offset :
        ][:512]
        assert (zlib.crc32(stored_bytes), len(expected[entry.slot])) == (
            entry.crc32,
            entry.tokens,
        )
    with pytest.raises(FileExistsError):
        write_shards(pieces, output_dir, vocabulary.dtype, "key", 256)


def test_sequence_id_gaps_fail_without_writing_manifest(pieces, vocabulary, tmp_path):
    output_dir = str(tmp_path / "shards")
    with pytest.raises(ValueError, match="gaps"):
        write_shards(
            pieces.filter(col("sequence_id") != 3),
            output_dir,
            vocabulary.dtype,
            "key",
            256,
        )
    with pytest.raises(FileNotFoundError):
        next(read_sequences(output_dir))
