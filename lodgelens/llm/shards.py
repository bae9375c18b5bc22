"""Write packed sequences in training order as fixed-stride binary shards.

A keyed Feistel network assigns each sequence a slot (its position in training order), so shuffling
needs neither a sort nor a permutation table, and is deterministic for a given key. See Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002.

A shard stores a range of slots as a raw matrix of little-endian token ids. A trainer reads the
shards sequentially and can resume at any slot with a single seek.
"""

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from zstandard import ZstdCompressor, ZstdDecompressor

from lodgelens.llm import arrays
from lodgelens.llm.tasks import map_batches
from lodgelens.sources.locations import Location
from lodgelens.staging import write_parquet

MANIFEST, INDEX = "manifest.json", "index.parquet"
_FEISTEL_ROUNDS = 8
_SHARD_PIECE_SCHEMA = "shard int, slot long, sequence_id long, offset long, ids binary"
_INDEX_SCHEMA = """
    slot long, sequence_id long, shard long, byte_offset long, tokens long, crc32 long
"""


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a directory of shards, saved as the manifest."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    key: str

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def padding(self) -> int:
        return np.iinfo(self.dtype).max


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(count)`` seeded by ``key``.

    The Feistel network's domain is the next power of four. Out-of-range results are permuted again
    until they are in range (cycle walking), which takes fewer than four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < count:
        raise ValueError(f"sequences must be numbered from 0 to {count - 1}")
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (arrays.mix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_shards(
    pieces: DataFrame,
    folder: str,
    dtype: np.dtype,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
) -> DataFrame:
    """Write the output of ``pack_documents`` as shards in a new directory and return the index.

    The index has one row per sequence: its ``slot``, its ``shard`` and ``byte_offset``, its number
    of ``tokens`` excluding padding, and the ``crc32`` of its bytes. The padding id is the maximum
    value of ``dtype``. Empty input produces a manifest but no shards.

    Each shard is built in memory by one task and renamed into place, so task retries are
    idempotent. The manifest is written last and marks the output as complete. ``folder`` must be
    accessible to PyArrow on the executors, as shared disks, HDFS, S3 and GCS are.
    """
    target = Location(pieces.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"{folder} exists; shards are only written to a new folder"
        )
    target.make_folder()
    uri = target.uri
    pieces = pieces.select("sequence_id", "offset", "ids")
    (num_sequences,) = pieces.agg(coalesce(F.max("sequence_id") + 1, lit(0))).first()
    layout = ShardLayout(
        num_sequences, sequence_tokens, shard_sequences, np.dtype(dtype).str, key
    )

    def write(shard: pa.Table) -> pa.Table:
        return _write_shard(shard, uri, layout)

    num_partitions = min(
        layout.shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    index = (
        map_batches(pieces, partial(_assign_shard_slots, layout), _SHARD_PIECE_SCHEMA)
        # The slot ranges are known and evenly sized, so partitioning needs no sampling.
        .repartitionById(max(num_partitions, 1), "shard")
        .groupBy("shard")
        .applyInArrow(write, _INDEX_SCHEMA)
    )
    written_index = write_parquet(index, (target / INDEX).path)
    if written_index.rows != num_sequences:
        raise ValueError("sequences must be numbered without gaps")
    (target / MANIFEST).create_json(asdict(layout))
    return written_index.frame


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the unpadded token ids of each sequence in training order, from ``start_slot`` onward.

    Intended for the trainer, so it needs no Spark session. ``folder`` is a URI or an absolute path.
    """
    fs, path = _file_system(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, rows_to_skip = divmod(
        min(start_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(rows_to_skip * layout.stride if shard == first_shard else 0)
            matrix = np.frombuffer(file.read(), layout.dtype).reshape(
                -1, layout.sequence_tokens
            )
        yield from (ids[ids != layout.padding] for ids in matrix)


def _assign_shard_slots(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Assign each piece a slot and a shard, and compress its token ids.

    Zstandard compresses the ids better than Spark's shuffle compression would.
    """
    compress = ZstdCompressor().compress
    for batch in batches:
        slots = permute(batch["sequence_id"].to_numpy(), layout.sequences, layout.key)
        yield {
            "shard": slots // layout.shard_sequences,
            "slot": slots,
            "sequence_id": batch["sequence_id"],
            "offset": batch["offset"],
            "ids": list(map(compress, batch["ids"].to_pylist())),
        }


def _write_shard(pieces: pa.Table, folder: str, layout: ShardLayout) -> pa.Table:
    shard = pieces["shard"][0].as_py()
    slots, first_indices, row_indices = np.unique(
        pieces["slot"], return_index=True, return_inverse=True
    )
    matrix = np.full((len(slots), layout.sequence_tokens), layout.padding, layout.dtype)
    decompress = ZstdDecompressor().decompress
    for row, offset, compressed_ids in zip(
        row_indices, pieces["offset"].to_numpy(), pieces["ids"]
    ):
        ids = np.frombuffer(decompress(compressed_ids.as_buffer()), layout.dtype)
        matrix[row, offset : offset + len(ids)] = ids

    fs, path = _file_system(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(matrix.data)
    fs.move(temp_path, f"{path}/{shard_name(shard)}")
    return pa.table(
        {
            "slot": slots,
            "sequence_id": pieces["sequence_id"].take(first_indices),
            "shard": np.full(len(slots), shard),
            "byte_offset": slots % layout.shard_sequences * layout.stride,
            "tokens": (matrix != layout.padding).sum(axis=1),
            "crc32": [zlib.crc32(ids) for ids in matrix],
        }
    )


def _file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve the filesystem and path. Unlike Hadoop, PyArrow needs escaped URIs and ``s3:``."""
    uri = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
