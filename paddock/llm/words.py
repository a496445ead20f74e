"""Flat-array representation of the words and word windows in an Arrow batch of texts. Runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of this size to limit a task's arrays to tens of megabytes.
SLICE_BYTES = 2_500_000

# The increment and the two multipliers of SplitMix64.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hash(left * GOLDEN + right)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def runs(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, end)
        for start, end in pairwise(find_run_boundaries(values).tolist())
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive, similarly sized slices of whole texts, each within `SLICE_BYTES` excluding its last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    n_slices = offsets[-1] // SLICE_BYTES + 1
    return runs(offsets[:-1] * n_slices // (offsets[-1] + 1))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a byte matrix."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, width)


def dictionary_encode_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of a matrix, returning each row's dictionary index and the distinct rows."""
    width = matrix.shape[1] * matrix.itemsize
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    encoded = pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, buffer]
    ).dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1],
        matrix.dtype,
        len(encoded.dictionary) * matrix.shape[1],
    )
    return encoded.indices.to_numpy(), distinct.reshape(-1, matrix.shape[1])


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def padded(self, size: int) -> "Words":
        """Return a copy in which non-empty texts are right-padded with empty words to at least `size` words."""
        pad_counts = np.where(self.sizes > 0, np.maximum(size - self.sizes, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return self._replace(
            vocabulary=vocabulary,
            codes=codes,
            bounds=self.bounds + sizes_to_offsets(pad_counts),
        )

    def window_counts(self, size: int) -> np.ndarray:
        """Count the windows of `size` consecutive words in each text."""
        return np.maximum(self.sizes - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index in `codes` of every window, in text order."""
        return concat_ranges(self.bounds[:-1], self.window_counts(size))

    def window_hashes(self, size: int) -> np.ndarray:
        hashes = self.hashes()
        rolling_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            rolling_hashes *= GOLDEN
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        return mix_hash(rolling_hashes[self.window_starts(size)])


def split_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> Words:
    """Split texts on ASCII whitespace, apply `normalize` to the distinct words, and drop any that end up empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = normalize(encoded.dictionary) if normalize else encoded.dictionary
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(
        (pc.binary_length(vocabulary).to_numpy() == 0)[codes]
    )
    return Words(
        vocabulary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )
