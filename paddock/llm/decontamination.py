"""Benchmark contamination detection: find exact and near-duplicate benchmark items in a corpus.

Each text is scanned with sliding windows sized to the benchmark items, with a stride of one word. Each window's
SimHash is looked up in an index of item fingerprints, and every candidate pair within the Hamming radius is
verified by its exact weighted Jaccard similarity.

Matching ignores case and punctuation. Shingles shared by many items are down-weighted, so that a common question
template cannot cause a false positive. The corpus is only scanned, never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from paddock.llm.corpus import read_table, stored, with_struct_fields
from paddock.llm.hash_arrays import (
    ShardedHashTable,
    compute_shard_bits,
    distribute_hash_table,
    write_hash_table,
)
from paddock.llm.parcels import PACKED_BATCH_SCHEMA
from paddock.llm.simhash import HammingIndex, fingerprint, compute_window_fingerprints
from paddock.llm.words import (
    sizes_to_offsets,
    split_batches,
    split_words,
    iter_text_slices,
)
from paddock.session import delete_materialized, new_scratch_path
from paddock.sources.files import Folder

# The benchmark is sent to workers in blocks of roughly this size. The corpus is scanned once per block.
BLOCK_BYTES, BYTES_PER_ITEM = 4 << 20, 256
BYTES_PER_SHINGLE = 6

# Weight of a shingle that occurs in at most one benchmark item. It drops by one each time the item count doubles.
MAX_WEIGHT = 4

# Window sizes are rounded down to this many significant bits, so a window covers more than 8/9 of its item, and
# all lengths between n and 2n need only eight sizes.
SIZE_DIGITS = 4

WINDOW_BATCH_SIZE = 65_536

MATCHES_SCHEMA = (
    "array<struct<item_id: long, similarity: double, start: int, end: int>>"
)
MATCH_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("similarity", pa.float64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)


class MatchConfig(NamedTuple):
    """A window matches an item if their fingerprints differ by at most `radius` bits and their similarity is at
    least `threshold`. Items shorter than `min_words` words are too short to indicate contamination and never match.
    """

    shingle_words: int = 2
    radius: int = 15
    threshold: float = 0.6
    min_words: int = 8


def _normalize_words(spellings: pa.Array) -> pa.Array:
    casefolded = pc.replace_substring(pc.utf8_lower(spellings), "ß", "ss")
    return pc.replace_substring_regex(casefolded, r"[^\pL\pN]+", "")


def _quantize_window_size(n_shingles: int) -> int:
    dropped_bits = max(n_shingles.bit_length() - SIZE_DIGITS, 0)
    return n_shingles >> dropped_bits << dropped_bits


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the offsets of each text within it."""
    words = split_words(texts, _normalize_words)
    return words.window_hashes(size), sizes_to_offsets(words.window_counts(size))


def _deduplicate_per_item(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.unique(item_hashes) for item_hashes in np.split(hashes, bounds[1:-1])]
    )


def _idf_weight(item_counts: np.ndarray) -> np.ndarray:
    return np.maximum(
        MAX_WEIGHT - np.log2(np.maximum(item_counts, 1)).astype(np.int8), 1
    )


def _count_batch_shingles(
    size: int, counts: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles = _deduplicate_per_item(*_hash_shingles(batch["text"], size))
        yield counts.pack(shingles, np.ones((1, len(shingles))))


def _build_item_frequencies(
    items_df: DataFrame, n_bytes: int, size: int
) -> ShardedHashTable:
    """Count the benchmark items that contain each shingle, and store the counts for workers to memory-map."""
    spark = items_df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "shingle-counts"))
    counts = ShardedHashTable(
        folder.uri, compute_shard_bits(n_bytes // BYTES_PER_SHINGLE), 1
    )
    write_hash_table(
        items_df.mapInArrow(
            partial(_count_batch_shingles, size, counts), PACKED_BATCH_SCHEMA
        ),
        counts,
        np.rint,
    )
    distribute_hash_table(spark, counts)
    return counts


def _make_weight_fn(
    hashes: np.ndarray, bounds: np.ndarray, counts: ShardedHashTable | None
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps shingles to IDF weights. Without `counts`, `hashes` must cover the full benchmark."""
    if counts:
        lookup_counts = counts.reader()
        return lambda shingles: _idf_weight(lookup_counts(shingles)[0])
    unique_hashes, item_counts = np.unique(
        _deduplicate_per_item(hashes, bounds), return_counts=True
    )
    shared_hashes = pa.array(unique_hashes[item_counts > 1])
    weights = _idf_weight(np.append(item_counts[item_counts > 1], 1))
    return lambda shingles: weights[
        pc.index_in(shingles, shared_hashes).fill_null(-1).to_numpy()
    ]


class _Matcher:
    """Matches texts against one block of benchmark items, using an index built inside the task."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        config: MatchConfig,
        counts: ShardedHashTable | None,
    ):
        self.matching = config
        self.item_ids = [item_id for item_id, _ in items]
        hashes, bounds = _hash_shingles(
            pa.array([text for _, text in items], pa.string()), config.shingle_words
        )
        self.items = np.split(hashes, bounds[1:-1])
        self.weigh = _make_weight_fn(hashes, bounds, counts)

        self.by_size = defaultdict(list)
        for item_idx, item_hashes in enumerate(self.items):
            if len(item_hashes) >= max(config.min_words - config.shingle_words + 1, 1):
                self.by_size[_quantize_window_size(len(item_hashes))].append(item_idx)
        weights, self.indexes = self.weigh(hashes), {}
        self.item_weights = np.split(weights, bounds[1:-1])
        for size, item_indices in self.by_size.items():
            starts = (
                bounds[item_idx] + self._margin(item_idx, size)
                for item_idx in item_indices
            )
            fingerprints = [
                fingerprint(hashes[start : start + size], weights[start : start + size])
                for start in starts
            ]
            self.indexes[size] = HammingIndex(np.array(fingerprints), config.radius)

    def _margin(self, number: int, size: int) -> int:
        """Return the offset of the centred fingerprint window within the item at index `number`."""
        return (len(self.items[number]) - size) // 2

    def _candidates(
        self, hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (distance, text index, item index, estimated item start) for each window within an item's radius."""
        max_size = max(self.indexes)
        lengths = np.diff(bounds)
        shingle_to_text = np.repeat(np.arange(len(lengths)), lengths)
        for start in range(0, len(hashes), WINDOW_BATCH_SIZE):
            chunk = slice(start, start + WINDOW_BATCH_SIZE + max_size - 1)
            for size, fingerprints in compute_window_fingerprints(
                hashes[chunk], weights[chunk], self.indexes
            ).items():
                for distance, query_idx, entry_idx in self.indexes[size].search(
                    fingerprints[:WINDOW_BATCH_SIZE]
                ):
                    text_idx, item_idx = (
                        int(shingle_to_text[start + query_idx]),
                        self.by_size[size][entry_idx],
                    )
                    if start + query_idx + size <= bounds[text_idx + 1]:
                        yield distance, text_idx, item_idx, start + query_idx - self._margin(
                            item_idx, size
                        )

        # Treat a text shorter than the window size as a single window.
        short_indices = np.flatnonzero((lengths > 0) & (lengths < max_size))
        chunks = (
            slice(bounds[text_idx], bounds[text_idx + 1]) for text_idx in short_indices
        )
        fingerprints = np.array(
            [fingerprint(hashes[chunk], weights[chunk]) for chunk in chunks], np.uint64
        )
        for size, index in self.indexes.items():
            text_indices = short_indices[lengths[short_indices] < size].tolist()
            for distance, query_idx, entry_idx in index.search(
                fingerprints[lengths[short_indices] < size]
            ):
                yield distance, text_indices[query_idx], self.by_size[size][
                    entry_idx
                ], int(bounds[text_indices[query_idx]])

    def _similarity(
        self, number: int, hashes: np.ndarray, weights: np.ndarray
    ) -> float:
        """Return the weighted Jaccard similarity of an item and a window, treating their shingles as multisets."""
        if set(self.items[number].tolist()).isdisjoint(hashes.tolist()):
            return 0.0
        item_multiset = Counter(
            np.repeat(self.items[number], self.item_weights[number]).tolist()
        )
        window_multiset = Counter(np.repeat(hashes, weights).tolist())
        intersection = (item_multiset & window_multiset).total()
        return intersection / (
            item_multiset.total() + window_multiset.total() - intersection
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        hashes, bounds = _hash_shingles(texts, self.matching.shingle_words)
        weights = self.weigh(hashes)
        best_matches = [{} for _ in range(len(texts))]
        for _, text_idx, item_idx, start in sorted(
            set(self._candidates(hashes, weights, bounds) if self.indexes else ())
        ):
            best_similarity = (
                best_matches[text_idx][item_idx][1]
                if item_idx in best_matches[text_idx]
                else 0
            )
            if best_similarity == 1:
                continue
            text_start, text_end = bounds[text_idx : text_idx + 2].tolist()
            window = slice(
                max(start, text_start), min(start + len(self.items[item_idx]), text_end)
            )
            similarity = self._similarity(item_idx, hashes[window], weights[window])
            if similarity >= self.matching.threshold and similarity > best_similarity:
                end = window.stop - text_start + self.matching.shingle_words - 1
                best_matches[text_idx][item_idx] = (
                    self.item_ids[item_idx],
                    similarity,
                    window.start - text_start,
                    end,
                )
        return pa.array(
            [list(text_matches.values()) for text_matches in best_matches],
            pa.list_(MATCH_ARROW_TYPE),
        )


def _matches_column(
    items: Sequence[tuple[int | None, str]],
    config: MatchConfig,
    counts: ShardedHashTable | None,
) -> Column:
    @arrow_udf(MATCHES_SCHEMA)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(items, config, counts)
        return (
            matcher.matches(texts[chunk])
            for texts in batches
            for chunk in iter_text_slices(texts)
        )

    return find_matches("text") if items else array()


def find_benchmark_items(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search each document for benchmark items and add `contaminated` and `matches` columns.

    `benchmark_df` must have `item_id` and `text` columns. For each item found, `matches` holds its `item_id` and the
    best window's `similarity`, `start` and `end`. Offsets count only words that contain a letter or digit.

    Verbatim occurrences are always found. An edited item is found if its fingerprint stays within the Hamming radius,
    which with the defaults is almost certain when one word in twenty is changed. The threshold is inclusive.

    Null and empty texts in either input never match, and long texts are not truncated. Duplicate items count once,
    and an item with a null id is reported with a null `item_id`. Each document row is searched independently,
    regardless of its id. Input columns are preserved unless an output column has the same name. An empty corpus
    returns no rows, and an empty benchmark produces no matches.
    """
    items_df = (
        benchmark_df.select(col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items_df.agg(F.sum(octet_length("text") + BYTES_PER_ITEM)).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    counts = (
        _build_item_frequencies(items_df, n_bytes, config.shingle_words)
        if n_blocks > 1
        else None
    )
    result_df = docs_df.withColumn("matches", array().cast(MATCHES_SCHEMA))
    accumulated_df = result_df
    for block in range(n_blocks):
        if block:
            previous_df = accumulated_df
            accumulated_df = stored(result_df, "matches")
            delete_materialized(previous_df)
        block_items = [
            tuple(row)
            for row in items_df.filter(
                pmod(xxhash64("*"), lit(n_blocks)) == block
            ).collect()
        ]
        matches = sort_array(
            concat("matches", _matches_column(block_items, config, counts))
        )
        result_df = with_struct_fields(accumulated_df, struct(matches.alias("matches")))
    return result_df.withColumn("contaminated", F.size("matches") > 0)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and best match."""
    matches_df = find_benchmark_items(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    max_similarity = array_max("matches.similarity")
    best_match = get(
        F.filter("matches", lambda match: match["similarity"] == max_similarity), 0
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        max_similarity.alias("similarity"),
    )
