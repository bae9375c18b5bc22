"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

1. Identical lines are deduplicated and identified by their 64-bit hash.
2. LSH banding over MinHash signatures of character shingles assigns similar lines to one bucket.
3. Lines that share a bucket are linked if the exact Jaccard similarity of their shingles meets the
   threshold, and union-find computes the connected components.
4. The first occurrence in corpus order is kept for each component.

Step 3 yields the same components as an all-pairs comparison per bucket, without enumerating the
pairs. Each line is first compared with a pivot, which resolves a large cluster of near-duplicates
in linear time. Only strays (lines outside the pivot's component) are compared with the other lines.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import add, ne, sub

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_union,
    bit_count,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from lodgelens.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    join_decisions,
    key_columns,
)
from lodgelens.llm.expressions import evaluate_once
from lodgelens.llm.union_find import UnionFind
from lodgelens.operators.joins import broadcast_if_small, lookup_join, prefilter
from lodgelens.staging import WriteResult, stage

_TRIM_CHARACTERS = " \t\r"
_DENSIFICATION_PROBES = 4
_SHINGLES_PER_ROW = 4  # Must be a power of two.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]
_STRAYS_PER_TASK = 128
_WAVE_GROWTH = 64
# The fast aggregate hash map helps when grouping by line, since the key repeats for every shingle,
# but not when grouping by bucket, where most keys are unique.
_LARGE_FAST_HASH_MAP_CONF = (
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
    "18",
)
_DISABLE_FAST_HASH_MAP_CONF = (
    "spark.sql.codegen.aggregate.map.twolevel.enabled",
    "false",
)
# Hashes have high cardinality, so Parquet dictionary encoding would be wasted work.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines of similarity s share a bucket with probability 1 - (1 - s ** band_size) ** bands. By
    default that is 0.995 at the threshold, and 0.99998 at 0.9. Lines with fewer shingles than bins
    have slightly lower recall: 0.99 at the threshold for 25 characters, and 0.98 for 16.
    """

    threshold: float = 0.8
    shingle_characters: int = 8
    bands: int = 10
    band_size: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and be 1 at most")
        if min(self.shingle_characters, self.bands, self.band_size) < 1:
            raise ValueError("shingle_characters, bands and band_size must be positive")

    def shingles(self, line_col: str) -> Column:
        """Return the 64-bit shingle hashes of a line, which must be at least one shingle long."""
        shingle_bytes = 4 * self.shingle_characters

        def hash_shingles(encoded: Column) -> Column:
            offsets = sequence(lit(1), length(encoded) - shingle_bytes + 1, lit(4))
            return transform(
                offsets,
                lambda offset: xxhash64(substring(encoded, offset, shingle_bytes)),
            )

        return evaluate_once(encode(line_col, "UTF-32"), hash_shingles)


def dedup_lines(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns."""
    return compute_line_removals(documents, config).select("row.*")


def compute_line_removals(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return the rewritten ``row`` and ``removed`` line numbers for each (``doc_id``, ``text``) row.

    Lines are split on line feeds, numbered from 0, and compared verbatim after trimming whitespace.
    Blank lines are always kept, and lines no longer than a shingle only match exact duplicates.
    The occurrence kept is the first in the document with the smallest id, null ids last. Null text
    stays null, and text with every line removed becomes empty. Rows with the same id and text are
    treated as one document and get the same result.
    """
    lines = _explode_lines(documents, config)
    with _override_conf(lines.sparkSession, *_LARGE_FAST_HASH_MAP_CONF):
        band_keys = stage(
            _compute_band_keys(lines, config), options=_HASH_WRITE_OPTIONS
        ).frame
    members = _find_bucket_members(band_keys.drop("copies"))
    occurrences = _find_candidate_occurrences(
        lines, members, band_keys.filter(col("copies") > 1)
    )
    texts = occurrences.filter(isnotnull("line")).select("line_id", "line").distinct()
    components = _build_components(members, stage(texts).frame, config)

    removals = _later_occurrences(components.find(occurrences, "line_id", "component"))

    def drop_removed_lines(doc_lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(doc_lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda i: doc_lines[i]), "\n")

    deduped_text = when(
        isnotnull("removed"), evaluate_once(split("row.text", "\n"), drop_removed_lines)
    )
    return join_decisions(documents, broadcast_if_small(removals), "left").select(
        col("row").withField("text", coalesce(deduped_text, "row.text")).alias("row"),
        coalesce("removed", array()).alias("removed"),
    )


def _explode_lines(documents: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    # Trimming a set of characters scans the whole line, so only trim lines that need it.
    line = col("line")
    needs_trim = greatest(
        *(line.startswith(char) | line.endswith(char) for char in _TRIM_CHARACTERS)
    )
    trimmed = when(needs_trim, btrim(line, lit(_TRIM_CHARACTERS))).otherwise(line)
    return (
        documents.select(*key_columns(), "text")
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", trimmed)
        .filter(col("line") != "")
        .withColumn("line_id", xxhash64("line"))
        .withColumn(
            "is_short", substring("line", config.shingle_characters + 1, 1) == ""
        )
    )


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Only use for settings that don't affect results."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def _compute_minhash_signatures(
    lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return each distinct line's count (``copies``) and minimum hash per bin, null if empty.

    Shingles are aggregated map-side, so only signatures are shuffled. Each row holds several, since
    looking up its line and checking every bin costs more than hashing a shingle. Per-shingle
    expressions avoid integer addition and multiplication because Spark's overflow checks allocate.
    """
    shingle_bytes = 2 * config.shingle_characters
    num_bins = config.bands * config.band_size
    slots = range(_SHINGLES_PER_ROW)

    def hash_shingle(slot: int) -> Column:
        # Pad a line's last row with its last shingle, which doesn't affect the minima.
        offset = least(col("offset").bitwiseOR(2 * slot), "last")
        return xxhash64(substring("units", offset, shingle_bytes)).alias(f"hash_{slot}")

    def assign_bin(slot: int) -> Column:
        return floor(col(f"hash_{slot}").bitwiseAND(0xFFFF) * (num_bins / 2**16))

    def compute_bin_min(n: int) -> Column:
        bin_hashes = ", ".join(
            f"if(bin_of_{slot} = {n}, hash_{slot}, null)" for slot in slots
        )
        return expr(
            f"min(least({bin_hashes})) FILTER (WHERE hit & shiftleft(1L, {n}) != 0) AS bin_{n}"
        )

    offsets = sequence(lit(1), "last", lit(2 * len(slots)))
    return (
        lines.filter(~col("is_short"))
        # UTF-16 bytes allow random access by offset; a string would be scanned from the start.
        .select("line_id", encode("line", "UTF-16LE").alias("units"))
        .withColumn("last", length("units") - shingle_bytes + 1)
        .withColumn("offset", explode(offsets))
        .select("line_id", "offset", *map(hash_shingle, slots))
        .withColumns({f"bin_of_{slot}": assign_bin(slot) for slot in slots})
        .withColumn(
            "hit", expr(" | ".join(f"shiftleft(1L, int(bin_of_{n}))" for n in slots))
        )
        .groupBy("line_id")
        .agg(
            expr("count(*) FILTER (WHERE offset = 1) AS copies"),
            *map(compute_bin_min, range(num_bins)),
        )
    )


def _compute_band_keys(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each distinct line's count (``copies``) and one bucket key column per LSH band.

    Uses one-permutation hashing with densification (Shrivastava and Li, ICML 2014). Each shingle
    is hashed once and assigned to one bin, which keeps its minimum. An empty bin probes a few
    others, then falls back to the minimum of its ring (a circular group of bins).
    """
    signatures = _compute_minhash_signatures(lines, config)
    num_bands = config.bands
    bin_cols = signatures.drop("line_id", "copies").columns
    # Each band takes one bin from each ring. Quadratic probing keeps the bands of a short
    # line from all depending on the same few shingles.
    rings = [
        bin_cols[start : start + num_bands]
        for start in range(0, len(bin_cols), num_bands)
    ]

    def densify_bin(ring: int, band: int) -> Column:
        steps = range(_DENSIFICATION_PROBES)
        probe_cols = (
            rings[(ring + step) % len(rings)][(band + step**2) % num_bands]
            for step in steps
        )
        return coalesce(*probe_cols, f"ring_{ring}")

    ring_minima = {f"ring_{i}": array_min(array(*ring)) for i, ring in enumerate(rings)}
    buckets = {
        f"band_{band}": xxhash64(
            lit(band), *(densify_bin(ring, band) for ring in range(len(rings)))
        )
        for band in range(num_bands)
    }
    return (
        signatures.withColumns(ring_minima)
        .withColumns(buckets)
        .select("line_id", "copies", *buckets)
    )


def _find_bucket_members(band_keys: DataFrame) -> DataFrame:
    """Return one row per line in each shared bucket, with the bucket's ``size`` and ``pivot``.

    The pivot is the line with the largest total bucket size, usually the source of the duplicates.
    """
    buckets = array(*band_keys.drop("line_id").columns)
    entries = band_keys.select("line_id", explode(buckets).alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    with _override_conf(band_keys.sparkSession, *_DISABLE_FAST_HASH_MAP_CONF):
        shared_buckets = broadcast_if_small(bucket_sizes.filter(col("size") > 1))
    # Break ties with the id scaled to below 0.5. Taking the max of a struct would require a sort.
    pivot_score = (
        F.sum("size").over(Window.partitionBy("line_id")) + col("line_id") / 2.0**65
    )
    members = stage(
        entries.join(shared_buckets, "bucket").withColumn("company", pivot_score)
    ).frame
    pivots = members.groupBy("bucket").agg(max_by("line_id", "company").alias("pivot"))
    return stage(
        members.join(broadcast_if_small(pivots), "bucket").drop("company")
    ).frame


def _find_candidate_occurrences(
    lines: DataFrame, members: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Return occurrences of candidate duplicates, with ``line`` set for those to be compared.

    Most lines occur once and share no bucket. They are never removed, so they are filtered out.
    """
    near_candidates = members.select("line_id", lit(True).alias("wanted"))
    exact_duplicates = repeated.select("line_id", lit(False))
    candidates = (
        near_candidates.union(exact_duplicates)
        .groupBy("line_id")
        .agg(F.max("wanted").alias("wanted"))
    )
    return stage(
        lines.join(broadcast_if_small(candidates), "line_id", "left")
        .filter(isnotnull("wanted") | col("is_short"))
        .select(
            *DOCUMENT_KEY,
            "line_no",
            "line_id",
            when(col("wanted"), col("line")).alias("line"),
        ),
        options=_HASH_WRITE_OPTIONS,
    ).frame


def _build_components(
    members: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> UnionFind:
    components = UnionFind()
    non_pivots = members.filter(col("line_id") != col("pivot"))
    pivot_pairs = non_pivots.select(col("line_id").alias("a"), col("pivot").alias("b"))
    _union_similar_pairs(components, stage(pivot_pairs.distinct()), texts, config)

    unresolved = stage(
        _find_unresolved_members(non_pivots, components), largest=F.max("size")
    )
    if not unresolved.rows:
        return components
    sketches = _build_bitmap_sketches(
        texts.join(unresolved.frame, "line_id", "left_semi"), config
    )
    member_sketches = stage(unresolved.frame.join(sketches, "line_id")).frame
    # Compare strays with the other lines in exponentially growing waves. A line that joins the
    # pivot's component is no longer a stray, so only true outliers are compared with every line.
    hash_position = pmod(xxhash64("line_id", "bucket"), "size")
    start, end = 0, _WAVE_GROWTH
    while start < unresolved.figures["largest"]:
        in_wave = hash_position.between(start, end - 1)
        pairs = stage(
            _find_cross_component_pairs(
                _with_components(member_sketches, components), in_wave, config
            )
        )
        if pairs.rows:
            _union_similar_pairs(components, pairs, texts, config)
        start, end = end, end * _WAVE_GROWTH
    return components


def _union_similar_pairs(
    components: UnionFind,
    pairs: WriteResult,
    texts: DataFrame,
    config: LineSimilarityConfig,
) -> None:
    """Merge the components of pairs (``a``, ``b``) whose Jaccard similarity meets the threshold."""
    pair_texts = pairs.frame
    for side in ("a", "b"):
        side_texts = prefilter(
            texts.toDF(side, f"line_{side}"), pairs.frame, side, pairs.rows
        )
        pair_texts = pair_texts.join(side_texts, side)
    shingle_cols = {
        f"set_{side}": config.shingles(f"line_{side}") for side in ("a", "b")
    }
    overlaps = pair_texts.withColumns(shingle_cols).withColumn(
        "common", size(array_intersect(*shingle_cols))
    )
    overlap_size = col("common")
    # Counting duplicate shingles gives a lower bound on the similarity, which is usually enough.
    passes_lower_bound = (
        overlap_size / (add(*map(size, shingle_cols)) - overlap_size)
        >= config.threshold
    )
    is_similar = passes_lower_bound | (
        overlap_size / size(array_union(*shingle_cols)) >= config.threshold
    )
    # Stage before filtering: a predicate pushed into the join would recompute the shingles per use.
    compared_pairs = stage(
        overlaps.select("a", "b", is_similar.alias("is_similar"))
    ).frame
    components.union(compared_pairs.filter("is_similar"))


def _with_components(members: DataFrame, components: UnionFind) -> DataFrame:
    with_roots = components.find(
        components.find(members, "line_id", "component"), "pivot", "main"
    )
    return with_roots.withColumn("is_stray", col("component") != col("main"))


def _find_unresolved_members(non_pivots: DataFrame, components: UnionFind) -> DataFrame:
    """Return members of buckets with unchecked pairs, and how many ``tasks`` their strays need."""
    non_pivots = non_pivots.filter(col("size") > 2)
    task_counts = (
        _with_components(non_pivots, components)
        .filter("is_stray")
        .groupBy("bucket")
        .agg(ceil(count("*") / _STRAYS_PER_TASK).alias("tasks"))
    )
    return lookup_join(non_pivots, task_counts, "bucket", "inner")


def _build_bitmap_sketches(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each line's count of distinct ``shingles`` and a bitmap in which each flips one bit.

    The bitmaps' Hamming distance is a lower bound on the number of differing shingles. This prunes
    most dissimilar pairs with no false negatives (Sandes et al., "Bitmap Filter", 2020).
    """
    bitmap_words = (
        expr(f"coalesce(bit_xor(flag) FILTER (WHERE word = {n}), 0) AS {name}")
        for n, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        texts.select("line_id", array_distinct(config.shingles("line")).alias("hashes"))
        # With a plain explode, Spark would compute the hashes twice, first for a non-empty check.
        .select("line_id", explode_outer("hashes").alias("hash"))
        .withColumn("word", shiftrightunsigned("hash", 32) % len(_BITMAP_COLUMNS))
        .withColumn("flag", expr("shiftleft(1L, int(hash & 63))"))
        .groupBy("line_id")
        .agg(count("*").alias("shingles"), *bitmap_words)
    )


def _find_cross_component_pairs(
    members: DataFrame, in_wave: Column, config: LineSimilarityConfig
) -> DataFrame:
    """Pair strays with this wave's lines from other components, applying the bitmap filter."""
    line_cols = ["line_id", "component", "shingles", *_BITMAP_COLUMNS]
    salt = pmod("line_id", "tasks").alias("task")
    all_salts = explode(sequence(lit(0), col("tasks") - 1)).alias("task")
    strays = (
        members.filter("is_stray").select("bucket", salt, *line_cols).alias("stray")
    )
    candidates = (
        members.filter(in_wave).select("bucket", all_salts, *line_cols).alias("partner")
    )

    def get_col_pair(name: str) -> tuple[Column, Column]:
        return col(f"stray.{name}"), col(f"partner.{name}")

    tolerance = (1 - config.threshold) / (1 + config.threshold)
    max_distance = ceil(add(*get_col_pair("shingles")) * tolerance)
    hamming_distance = reduce(
        add, (bit_count(a.bitwiseXOR(b)) for a, b in map(get_col_pair, _BITMAP_COLUMNS))
    )
    return (
        strays.join(candidates, ["bucket", "task"])
        .filter(
            ne(*get_col_pair("component"))
            & (F.abs(sub(*get_col_pair("shingles"))) <= max_distance)
        )
        .filter(hamming_distance <= max_distance)
        .select(
            least(*get_col_pair("line_id")).alias("a"),
            greatest(*get_col_pair("line_id")).alias("b"),
        )
        .distinct()
    )


def _later_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return, per document, the line numbers of all but each ``component``'s first occurrence."""
    positions = occurrences.select(
        "component", corpus_sort_key("line_no").alias("place")
    )
    first_occurrences = (
        positions.groupBy("component")
        .agg(F.min("place").alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        positions.join(broadcast_if_small(first_occurrences), "component")
        .filter(col("place") != col("first"))
        .select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("line_no")).alias("removed"))
    )
