"""Tests that bound Python worker count and memory, as workers share executor memory with the JVM."""

import os
import random
import re
import tracemalloc
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa

import corpus_pipeline
from lodgelens.llm import language, tokens
from lodgelens.llm.decontamination import find_leaks
from lodgelens.llm.queries import END_ID, TOKENIZER_FILE
from lodgelens.llm.tasks import map_batches
from lodgelens.llm.words import Words
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import frame


def test_chained_map_batches_calls_share_one_worker(spark):
    def add_first_pid(batches):
        for batch in batches:
            yield {"id": batch["id"], "first": [os.getpid()] * len(batch)}

    def add_second_pid(batches):
        for batch in batches:
            yield batch.to_pydict() | {"second": [os.getpid()] * len(batch)}

    first_df = map_batches(
        spark.range(40, numPartitions=4), add_first_pid, "id long, first long"
    )
    chained_rows = map_batches(
        first_df, add_second_pid, "id long, first long, second long"
    ).collect()
    assert all(row.first == row.second for row in chained_rows)
    assert (
        [row.id for row in chained_rows]
        == [row.id for row in first_df.collect()]
        == list(range(40))
    )


def test_find_leaks_uses_at_most_one_worker_per_task(spark):
    benchmark_text = generate_text(random.Random(1), 3)
    corpus = documents(spark, [(1, benchmark_text), (2, "another text")])
    df_class = type(corpus)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        leaks = find_leaks(
            corpus, frame(spark, "item_id long, text string", (7, benchmark_text))
        )
    assert [(leak.doc_id, leak.item_id) for leak in leaks.collect()] == [(1, 7)]
    input_plans = [
        call.args[0]._jdf.queryExecution().toString() for call in spy.call_args_list
    ]
    assert input_plans and not any("MapInArrow" in plan for plan in input_plans)


def test_linux_worker_releases_freed_memory_to_os(spark):
    def get_rss_mb(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) // 1024

    def fragment_heap(batches):
        list(batches)
        # Retain some blocks so the allocator cannot trim the heap automatically.
        blocks = [np.ones(2**12) for _ in range(2**12)]
        retained_blocks.extend(blocks[::-64])
        blocks.clear()
        yield {"pid": [os.getpid()], "megabytes": [get_rss_mb(os.getpid())]}

    retained_blocks = []
    (worker,) = map_batches(
        spark.range(0, 1, 1, 1), fragment_heap, "pid long, megabytes long"
    ).collect()
    assert get_rss_mb(worker.pid) < worker.megabytes - 100


def test_full_jvm_gc_runs_before_packing(spark, monkeypatch):
    java = spark.sparkContext._jvm.java
    strong_refs = java.util.ArrayList()
    strong_refs.add("what an earlier stage left")
    weak_refs = java.util.Collections.newSetFromMap(java.util.WeakHashMap())
    weak_refs.addAll(strong_refs)
    # Surviving a full GC promotes the object to the old generation, which minor GCs skip.
    java.lang.System.gc()
    del strong_refs[0]
    monkeypatch.setattr(corpus_pipeline, "packed_pieces", lambda _: weak_refs.size())
    assert corpus_pipeline.pack(spark, documents(spark, []), "") == 0


def test_encoder_cache_has_low_memory_overhead_per_chunk():
    encoder = tokens.CachingEncoder(tokens.Vocabulary.load(TOKENIZER_FILE, END_ID))
    rng, num_chunks = random.Random(3), 30_000
    texts = pa.array(
        [" ".join("".join(rng.choices("aeinrst", k=10)) for _ in range(num_chunks))]
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(encoder._known) > 0.99 * num_chunks
    assert (
        retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before
        < 60 * num_chunks
    )


def test_encoder_cache_handles_hash_collisions(monkeypatch):
    vocabulary = tokens.Vocabulary.load(TOKENIZER_FILE, END_ID)
    rng = random.Random(4)
    batches = [pa.array([generate_text(rng, 30)]) for _ in range(3)]
    expected = list(map(tokens.CachingEncoder(vocabulary).encode, batches))
    monkeypatch.setattr(tokens, "hash", len, raising=False)
    encoded = map(tokens.CachingEncoder(vocabulary).encode, batches)
    assert [batch["ids"] for batch in encoded] == [batch["ids"] for batch in expected]


def make_shard(num_passages):
    rng, languages = random.Random(2), list(SYLLABLES)
    labels = [n % len(languages) for n in range(num_passages)]
    return pa.table(
        {
            "label": labels,
            "passage": [generate_text(rng, 5, languages[n]) for n in labels],
        }
    )


def test_language_shard_fit_peak_memory_is_small_multiple_of_text_size():
    shard = make_shard(12_000)
    tracemalloc.start()
    try:
        language._fit_shard(shard, len(SYLLABLES))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * shard["passage"].nbytes


def test_sliced_feature_extraction_matches_full_shard(monkeypatch):
    passages = pa.chunked_array(
        [["12 !"], *make_shard(300)["passage"].chunks * 2, ["?"]]
    )
    words = Words.of(passages, "L")
    expected = language._extract_distinct_word_features(words)
    monkeypatch.setattr(language, "SLICE_BYTES", 2**13)
    counts, occurrences, sizes, ids = language._vocabulary(passages)
    assert np.array_equal(counts, words.counts)
    assert np.array_equal(occurrences, expected.occurrences)
    assert np.array_equal(sizes, np.bincount(expected.items))
    assert np.array_equal(ids, expected.ids[np.argsort(expected.items, kind="stable")])
