"""Shuffle small per-word records by packing thousands of them into each row.

With one row per record, the shuffle files would be several times the size of the corpus. Instead, each task packs the
records for the same group into one compressed *block*, and Spark repartitions the blocks by group.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from paddock.llm.corpus import partitioned
from paddock.llm.words import runs

PACKED_BATCH_SCHEMA = "`group` long, n_records long, payload binary"

# Maximum number of blocks per batch. With more groups than this, the shuffle runs in multiple stages.
FAN_OUT = 1024

CHUNK_RECORDS = 1_250_000

# Each group holds about a million records, so a task receives a few hundred megabytes.
GROUPS_PER_TASK = 24


class RecordPartitioner(NamedTuple):
    """Partitions records (NumPy structured arrays) into groups numbered from 0."""

    dtype: np.dtype
    n_groups: int
    group_of: Callable[[np.ndarray], np.ndarray]

    def strides(self) -> list[int]:
        """Return the number of consecutive groups that share a block at each shuffle stage."""
        strides = [1]
        while strides[0] * FAN_OUT < self.n_groups:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def pack(self, records: np.ndarray, stride: int | None = None) -> pa.RecordBatch:
        groups = self.group_of(records) // (stride or self.strides()[0])
        order = np.argsort(
            groups.astype(np.min_scalar_type(self.n_groups)), kind="stable"
        )
        records, groups = records.take(order), groups[order]
        group_slices = list(runs(groups))
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {
            "group": pa.array(
                [int(groups[group_slice.start]) for group_slice in group_slices],
                pa.int64(),
            ),
            "n_records": pa.array(
                [group_slice.stop - group_slice.start for group_slice in group_slices],
                pa.int64(),
            ),
            "payload": pa.array(
                [
                    compressor.compress(_serialize_records(records[group_slice]))
                    for group_slice in group_slices
                ],
                pa.binary(),
            ),
        }
        return pa.record_batch(columns)

    def unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each group with its records in bounded-size chunks. The partition must be sorted by group."""
        blocks = (block for batch in batches for block in batch.to_pylist())
        for group, group_blocks in groupby(blocks, itemgetter("group")):
            yield group, self._chunks(group_blocks)

    def _chunks(self, blocks: Iterable[dict]) -> Iterator[np.ndarray]:
        buffered, n_records = [], 0
        for block in blocks:
            buffered.append(block)
            n_records += block["n_records"]
            if n_records >= CHUNK_RECORDS:
                yield self._opened(buffered, n_records)
                buffered, n_records = [], 0
        if buffered:
            yield self._opened(buffered, n_records)

    def _opened(self, blocks: list[dict], n_records: int) -> np.ndarray:
        records = np.empty(n_records, self.dtype)
        decompressor = zstandard.ZstdDecompressor()
        start = 0
        for block in blocks:
            _deserialize_into(
                decompressor.decompress(block["payload"]),
                records[start : start + block["n_records"]],
            )
            start += block["n_records"]
        return records


def _iter_field_bytes(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a byte view of each field. Integer fields are transposed so unused high bytes form compressible runs."""
    matrix = records.view(np.uint8).reshape(len(records), -1)
    for field_dtype, offset in records.dtype.fields.values():
        field = matrix[:, offset : offset + field_dtype.itemsize]
        yield field.T if field_dtype.kind in "iu" else field


def _serialize_records(records: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(field) for field in _iter_field_bytes(records))


def _deserialize_into(content: bytes, records: np.ndarray) -> None:
    start = 0
    for field in _iter_field_bytes(records):
        field[...] = np.frombuffer(content, np.uint8, field.size, start).reshape(
            field.shape
        )
        start += field.size


def _repack_batches(
    route: RecordPartitioner, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        route.pack(chunk, stride)
        for _, chunks in route.unpack(batches)
        for chunk in chunks
    )


def shuffle_by_group(blocks: DataFrame, route: RecordPartitioner) -> DataFrame:
    """Repartition and sort blocks by group, as required by `route.unpack`.

    Uses more partitions than the session's shuffle setting if each would otherwise exceed `GROUPS_PER_TASK` groups.
    """
    for stride in route.strides()[1:]:
        blocks = blocks.hint("rebalance", "group").sortWithinPartitions("group")
        blocks = blocks.mapInArrow(
            partial(_repack_batches, route, stride), PACKED_BATCH_SCHEMA
        )
    return partitioned(
        blocks, ceil(route.n_groups / GROUPS_PER_TASK), "group"
    ).sortWithinPartitions("group")
