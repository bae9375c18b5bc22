"""Dictionary lookup for arrays of terms, preserving each term's row and position."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    collect_set,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from lodgelens.operators.joins import MOST_BROADCAST_BYTES, lookup_join
from lodgelens.staging import stage

MAX_INLINE_TERMS = 20_000


class Dictionary:
    """A lookup table with one ``entry`` per ``term``, materialised once on construction.

    Up to ``max_inline_terms`` terms are inlined in the query plan as a literal, so a lookup is a
    plain projection: the texts, which are most of the data, are neither exploded nor shuffled. A
    larger dictionary is broadcast as two Arrow arrays, which also avoids shuffling the texts. Only
    a dictionary that exceeds the broadcast size limit stays distributed and is joined.
    """

    def __init__(
        self,
        table: DataFrame,
        term: Column,
        entry: Column,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ):
        table = table.select(term.alias("term"), entry.alias("entry")).dropna()
        hashed = table.select(F.hash("term"), "term", to_json(struct("entry")))
        entries = hashed.take(max_inline_terms + 1)
        self._table = self._buckets = self._broadcast_entries = None
        self._bucket_count = len(entries) + 1
        if len(entries) > max_inline_terms:
            row_bytes = octet_length(struct("term", "entry").cast("string"))
            staged = stage(table, bytes=F.sum(row_bytes))
            self._table = staged.frame
            if staged.figures["bytes"] <= MOST_BROADCAST_BYTES:
                self._broadcast_entries = _make_broadcast_lookup(staged.frame)
        else:
            entry_type = table.schema["entry"].dataType
            self._buckets = _build_hash_buckets(entries, self._bucket_count, entry_type)

    def look_up(self, df: DataFrame, terms: str, output_col: str) -> DataFrame:
        """Add the array ``output_col`` with the entry, or null, for each element of ``terms``."""
        if self._broadcast_entries:
            return df.withColumn(output_col, self._broadcast_entries(terms))
        if self._buckets is None:
            return self._look_up_by_join(df, terms, output_col)
        return df.withColumn(output_col, transform(terms, self._inline_entry))

    def _inline_entry(self, term: Column) -> Column:
        bucket = get(self._buckets, pmod(F.hash(term), self._bucket_count))
        return try_element_at(bucket, term)

    def _look_up_by_join(self, df: DataFrame, terms: str, output_col: str) -> DataFrame:
        keyed = df.withColumn("_digest", unhex(sha2(to_json(terms), 256)))
        exploded_terms = keyed.select(
            "_digest", explode(array_distinct(terms)).alias("term")
        )
        matches = (
            lookup_join(exploded_terms, self._table, "term", "inner")
            .groupBy("_digest")
            .agg(map_from_entries(collect_set(struct("term", "entry"))).alias("_found"))
        )
        entries = transform(terms, lambda term: try_element_at("_found", term))
        return lookup_join(keyed, matches, "_digest").select(
            *df.columns, entries.alias(output_col)
        )


def _make_broadcast_lookup(table: DataFrame) -> Callable[[str], Column]:
    """Build a UDF mapping term arrays to entry arrays. Workers don't need this library."""
    arrays = [column.combine_chunks() for column in table.toArrow().columns]
    broadcast_arrays = table.sparkSession.sparkContext.broadcast(arrays)

    def look_up_entries(texts: pa.Array) -> pa.Array:
        terms, entries = broadcast_arrays.value
        batch_terms = texts.flatten().dictionary_encode()
        # Build the hash table from the batch's distinct terms only, not the whole dictionary.
        batch_indices = pc.index_in(terms, batch_terms.dictionary)
        entry_indices = np.full(len(batch_terms.dictionary), -1)
        entry_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        values = entries.take(
            pa.array(entry_indices, mask=entry_indices < 0).take(batch_terms.indices)
        )
        ends = np.cumsum(texts.value_lengths().fill_null(0).to_numpy())
        offsets = pa.array(np.append(0, ends), pa.int32())
        return pa.ListArray.from_arrays(offsets, values, mask=texts.is_null())

    # Nondeterministic so Spark won't inline a lookup into the next one's argument, where it fails.
    return arrow_udf(
        look_up_entries, ArrayType(table.schema["entry"].dataType)
    ).asNondeterministic()


def _build_hash_buckets(
    entries: list[Row], num_buckets: int, entry_type: DataType
) -> Column:
    """Hash the entries into a literal array of small maps, since Spark scans a map linearly."""
    buckets = [{} for _ in range(num_buckets)]
    for term_hash, term, entry in entries:
        buckets[term_hash % num_buckets][term] = json.loads(entry)["entry"]
    return from_json(
        lit(json.dumps(buckets)), ArrayType(MapType(StringType(), entry_type))
    )
