"""Hash-keyed sums, aggregated in Spark, stored as sorted arrays and memory-mapped by the workers that read them.

Keys are sharded by their leading bits, with one file per shard. A shard stores the sorted low 32 bits of its
keys, an offset index on the next 16 bits, and a dictionary code per key that points to a distinct row of values.
This takes about six bytes per key. With about a million keys per shard, the false positive rate for a missing
key is about four in a billion.
"""

import io
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paddock.llm.corpus import low_resource_settings
from paddock.llm.parcels import RecordPartitioner, shuffle_by_group
from paddock.llm.words import sizes_to_offsets, dictionary_encode_rows, runs

REMAINDER_BITS, INDEX_BITS = 32, 16
KEYS_PER_SHARD = 1_200_000

# Shards are at most 10 MB each, so this limit caps disk usage at 40 GB per worker.
MAX_COPIED_SHARDS = 4096


class Shard(NamedTuple):
    index: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the values for `keys` with a vectorized binary search, returning zeros for missing keys."""
        slots = _slot_indices(keys)
        key_remainders = keys.astype(np.uint32)
        first = self.index[slots].astype(np.intp)
        last = self.index[slots + 1].astype(np.intp) - 1
        positions = np.minimum(first, last)
        for bit in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(positions + (1 << bit), last)
            positions += (probe - positions) * (
                self.remainders[probe] <= key_remainders
            )
        is_present = (first <= last) & (self.remainders[positions] == key_remainders)
        return self.values.take(self.codes[positions], axis=0) * is_present[:, None]


def _slot_indices(keys: np.ndarray) -> np.ndarray:
    return ((keys >> REMAINDER_BITS) & ((1 << INDEX_BITS) - 1)).astype(np.intp)


def compute_shard_bits(n_keys: int) -> int:
    return (n_keys // KEYS_PER_SHARD).bit_length()


class ShardedHashTable(NamedTuple):
    """A table that maps each 64-bit hash to `width` sums, stored in 2^`shard_bits` files under `uri`."""

    uri: str
    shard_bits: int
    width: int

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    @property
    def key_bits(self) -> int:
        return min(64, self.shard_bits + INDEX_BITS + REMAINDER_BITS)

    @property
    def route(self) -> RecordPartitioner:
        record_dtype = np.dtype([("key", "u8"), ("sums", "f8", (self.width,))])
        return RecordPartitioner(
            record_dtype, self.n_shards, lambda records: self.shard_of(records["key"])
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (self.key_bits - self.shard_bits)

    def summed(self, keys: np.ndarray, columns: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        records = np.empty(len(unique_keys), self.route.dtype)
        records["key"] = unique_keys
        for column_index, column in enumerate(columns):
            records["sums"][:, column_index] = np.bincount(inverse, column)
        return records

    def pack(self, hashes: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate a batch and pack it for the shuffle. Even a hot key produces only one record per batch."""
        return self.route.pack(self.summed(hashes >> (64 - self.key_bits), columns))

    def map_shard(self, number: int) -> Shard | None:
        """Memory-map a shard, sharing its pages among a host's workers. An empty shard has no file and returns None."""
        parsed_uri = urlsplit(self.uri)
        table_dir = Path(unquote(parsed_uri.path))
        if parsed_uri.scheme != "file":
            table_dir = Path(SparkFiles.get(table_dir.name))
        if not table_dir.is_dir():
            raise FileNotFoundError(f"{self.uri} is not visible to this worker")
        for path in table_dir.glob(f"shard={number}/part-*"):
            with pa.memory_map(str(path)) as file:
                return Shard(*(_read_mapped_array(file) for _ in Shard._fields))
        return None

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a lookup function for use in a task. It maps n hashes to `width` arrays of n sums, zero if missing."""
        get_shard = lru_cache(maxsize=8192)(self.map_shard)

        def read(hashes: np.ndarray) -> np.ndarray:
            keys, inverse = np.unique(
                hashes >> (64 - self.key_bits), return_inverse=True
            )
            values = np.zeros((len(keys), self.width))
            shard_ids = self.shard_of(keys)
            for shard_slice in runs(shard_ids):
                if shard := get_shard(int(shard_ids[shard_slice.start])):
                    values[shard_slice] = shard.find(keys[shard_slice])
            return values.take(inverse, axis=0).T

        return read


def _read_mapped_array(file: pa.MemoryMappedFile) -> np.ndarray:
    file.seek(file.tell() + -file.tell() % np.lib.format.ARRAY_ALIGN)
    np.lib.format.read_magic(file)
    shape, _, dtype = np.lib.format.read_array_header_1_0(file)
    return np.frombuffer(
        file.read_buffer(int(np.prod(shape)) * dtype.itemsize), dtype
    ).reshape(shape)


def _serialize_shard(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Serialize the arrays of a `Shard` consecutively in NumPy's format, padded for alignment."""
    codes, values = dictionary_encode_rows(sums)
    index = sizes_to_offsets(
        np.bincount(_slot_indices(keys), minlength=1 << INDEX_BITS)
    ).astype(np.uint32)
    buffer = io.BytesIO()
    for array in Shard(
        index,
        keys.astype(np.uint32),
        codes.astype(np.min_scalar_type(len(values))),
        values,
    ):
        buffer.write(bytes(-buffer.tell() % np.lib.format.ARRAY_ALIGN))
        np.lib.format.write_array(buffer, array, version=(1, 0))
    return buffer.getvalue()


def _build_shard_files(
    table: ShardedHashTable, finish: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_sums(acc: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        combined = np.concatenate([acc, chunk]) if len(acc) else chunk
        return table.summed(combined["key"], combined["sums"].T)

    for shard_id, chunks in table.route.unpack(batches):
        records = reduce(merge_sums, chunks, np.empty(0, table.route.dtype))
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "content": [_serialize_shard(records["key"], finish(records["sums"]))],
            }
        )


def write_hash_table(
    packed_df: DataFrame,
    table: ShardedHashTable,
    finish: Callable[[np.ndarray], np.ndarray],
) -> None:
    """Aggregate the packed batches from `table.pack`, apply `finish` to the sums and write the table's shards.

    The text writer stores each value's bytes unchanged, which lets Spark's commit protocol protect the files
    against failed and retried tasks.
    """
    shards_df = shuffle_by_group(packed_df, table.route).mapInArrow(
        partial(_build_shard_files, table, finish), "shard long, content binary"
    )
    writer = shards_df.select("shard", col("content").cast("string")).write.partitionBy(
        "shard"
    )
    with low_resource_settings(packed_df.sparkSession):
        writer.text(unquote(table.uri), compression="none")


def distribute_hash_table(spark: SparkSession, table: ShardedHashTable) -> None:
    """Copy the table to the workers for memory mapping, unless it is already on a mounted file system."""
    if urlsplit(table.uri).scheme == "file":
        return
    if table.n_shards > MAX_COPIED_SHARDS:
        raise ValueError(
            f"{table.uri} is too large to copy to every worker; keep it on a mounted file system"
        )
    spark.sparkContext.addFile(table.uri, recursive=True)
