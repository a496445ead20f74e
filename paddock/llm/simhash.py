"""SimHash fingerprints of sliding windows (Charikar, 2002) and Hamming distance search by multi-index hashing
(Norouzi, Punjani and Fleet, 2012). Runs on executors."""

from collections.abc import Collection, Iterator

import numpy as np

from paddock.llm.words import find_run_boundaries

N_BLOCKS, BLOCK_VALUES = 4, 1 << 16

# Fingerprint windows in batches small enough for their prefix sums to fit in the CPU cache.
WINDOW_BATCH_SIZE = 4096


def _compute_bit_weights(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a feature-by-bit matrix with +weight where the feature's hash bit is set and -weight elsewhere."""
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.int8).reshape(-1, 64)
    return (2 * bits - 1) * weights[:, None]


def fingerprint(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    """Compute the SimHash, setting each bit whose weighted sum is positive. Weights are 8-bit integers."""
    return np.packbits(_compute_bit_weights(hashes, weights).sum(axis=0) > 0).view(
        np.uint64
    )[0]


def _compute_prefix_sums(bit_weights: np.ndarray) -> np.ndarray:
    """Return the sums of the first 0, 1, 2, ... rows, offset by a bias that keeps them non-negative.

    Biased sums never overflow their lane, so several lanes can be added at once as one 64-bit integer (SWAR).
    """
    bias = len(bit_weights) * int(np.abs(bit_weights[:, 0]).max())
    lanes = np.full((len(bit_weights) + 1, 64), bias, np.min_scalar_type(2 * bias))
    lanes[1:] += bit_weights.astype(lanes.dtype)
    packed = lanes.view(np.uint64)
    packed[1:] -= packed[0, 0]
    return packed.cumsum(axis=0).view(lanes.dtype)


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the `fingerprint` of every sliding window of each size, using differences of prefix sums."""
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    batch_span = WINDOW_BATCH_SIZE + max(window_sizes) - 1
    for start in range(0, len(hashes), WINDOW_BATCH_SIZE):
        prefix_sums = _compute_prefix_sums(
            _compute_bit_weights(
                hashes[start : start + batch_span], weights[start : start + batch_span]
            )
        )
        for size in window_sizes:
            batch = fingerprints[size][start : start + WINDOW_BATCH_SIZE]
            batch[:] = np.packbits(
                prefix_sums[size : size + len(batch)] > prefix_sums[: len(batch)]
            ).view(np.uint64)
    return fingerprints


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T


class _BlockTable:
    """Maps each value of one block to a bucket of fingerprints in contiguous slots. Slot 0 marks an empty bucket."""

    def __init__(
        self, fingerprints: np.ndarray, block: np.ndarray, flip_masks: np.ndarray
    ):
        bucket_keys = (block[:, None] ^ flip_masks).ravel()
        order = np.argsort(bucket_keys, kind="stable")
        bounds = find_run_boundaries(bucket_keys[order])
        slot_dtype = np.min_scalar_type(len(bucket_keys) + 1)
        self.prints = fingerprints
        self.entries = np.append(0, order // len(flip_masks)).astype(
            np.min_scalar_type(len(fingerprints))
        )
        self.first = np.zeros(BLOCK_VALUES, slot_dtype)
        self.first[bucket_keys[order[bounds[:-1]]]] = bounds[:-1] + 1
        self.continues = np.ones(len(bucket_keys) + 1, bool)
        self.continues[bounds] = False

    def search(
        self, queries: np.ndarray, block: np.ndarray, radius: int
    ) -> Iterator[tuple[int, int, int]]:
        slots = self.first.take(block)
        active_queries = np.flatnonzero(slots > 0)
        slots = slots.take(active_queries).astype(np.intp)
        while len(active_queries):
            candidates = self.entries.take(slots)
            distances = np.bitwise_count(
                queries.take(active_queries) ^ self.prints.take(candidates)
            )
            matches = np.flatnonzero(distances <= radius)
            yield from zip(
                distances[matches].tolist(),
                active_queries[matches].tolist(),
                candidates[matches].tolist(),
            )
            remaining = np.flatnonzero(self.continues.take(slots))
            active_queries = active_queries[remaining]
            slots = slots[remaining] + 1


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance `radius` of a query.

    A matching pair differs by at most `radius` // 4 bits in at least one of its four blocks. Each fingerprint is
    therefore indexed, per block, under every value within that distance, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        self.radius = radius
        self.tables = [
            _BlockTable(fingerprints, block, flip_masks)
            for block in _split_into_blocks(fingerprints)
        ]

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (distance, query index, fingerprint index) for each pair within the radius. Pairs may repeat."""
        for table, block in zip(self.tables, _split_into_blocks(queries)):
            yield from table.search(queries, block, self.radius)
