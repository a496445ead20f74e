"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a sorted table.

Each signature is split into one *path* of MinHash values per tree. Sorted by path, a tree's documents form the leaves
of a prefix trie, and documents under the same node are neighbours. Two documents with Jaccard similarity s share a
node at depth d in a given tree with probability s^d, so shorter prefixes give higher recall but more candidates.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    explode,
    lit,
    substring,
    xxhash64,
)

from paddock.llm.corpus import stored
from paddock.llm.words import (
    Words,
    sizes_to_offsets,
    to_byte_matrix,
    mix_hash,
    find_run_boundaries,
    split_batches,
    split_words,
)
from paddock.operators.components import to_undirected_edges
from paddock.operators.joins import lookup

LABEL_DTYPE = np.dtype("u2")

# Shingles are hashed under all permutations in batches small enough to stay in the CPU cache.
SHINGLE_BATCH_SIZE = 32_768


class ForestConfig(NamedTuple):
    """LSH forest parameters: the number of trees (at most 256) and the number of MinHash values per path."""

    n_trees: int = 32
    max_depth: int = 8

    def recall(self, similarity_counts: Mapping[float, int], depth: int) -> float:
        """Return the expected fraction of pairs that collide at `depth` in any tree, given pair counts by similarity."""
        expected_misses = sum(
            count * (1 - similarity**depth) ** self.n_trees
            for similarity, count in similarity_counts.items()
        )
        return 1 - expected_misses / sum(similarity_counts.values())

    def depth_for(
        self, similarity_counts: Mapping[float, int], target_recall: float
    ) -> int:
        """Return the greatest prefix depth that reaches `target_recall`, given pair counts by similarity."""
        for depth in range(self.max_depth, 0, -1):
            if self.recall(similarity_counts, depth) >= target_recall:
                return depth
        raise ValueError(
            f"{self.n_trees} trees are too few for a recall of {target_recall} at this threshold"
        )


def tokenize_for_shingling(texts: pa.Array, shingle_words: int) -> Words:
    """Split texts into lowercase words, padded so that a text shorter than a shingle yields exactly one shingle."""
    return split_words(texts, pc.utf8_lower).padded(shingle_words)


def _compute_minhashes(
    shingles: np.ndarray, shingle_counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute each document's minimum shingle hash under each permutation, hashed down to a two-byte label."""
    multipliers = (
        mix_hash(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    doc_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    minhashes = np.full(
        (len(shingle_counts), n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        values = shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
        doc_starts = find_run_boundaries(
            doc_indices[start : start + SHINGLE_BATCH_SIZE]
        )[:-1]
        batch_minima = np.array(
            [
                np.minimum.reduceat(values * multiplier, doc_starts)
                for multiplier in multipliers
            ]
        )
        batch_docs = doc_indices[start + doc_starts]
        minhashes[batch_docs] = np.minimum(minhashes[batch_docs], batch_minima.T)
    return mix_hash(minhashes.astype(np.uint64)).astype(LABEL_DTYPE)


def _compute_signatures(
    forest: ForestConfig, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_for_shingling(batch["text"], shingle_words)
        shingles, shingle_counts = words.window_hashes(
            shingle_words
        ), words.window_counts(shingle_words)
        labels = _compute_minhashes(
            shingles, shingle_counts, forest.n_trees * forest.max_depth
        )
        fingerprints = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(
                shingles, sizes_to_offsets(shingle_counts)[1:-1]
            )
        ]
        columns = {
            "fingerprint": fingerprints,
            "n_shingles": shingle_counts,
            "signature": [row.tobytes() for row in labels],
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns}).filter(
            shingle_counts > 0
        )


def signatures(
    documents: DataFrame, forest: ForestConfig, shingle_words: int
) -> DataFrame:
    """Compute each document's MinHash `signature`, `n_shingles` and a `fingerprint` of its ordered shingles.

    Documents with no words are dropped.
    """
    schema = "doc_id long, fingerprint binary, n_shingles long, signature binary"
    return documents.mapInArrow(
        partial(_compute_signatures, forest, shingle_words), schema
    )


def _find_shared_prefix_leaves(
    forest: ForestConfig, min_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter sorted leaves to those that may share a node at `min_depth`.

    Adds `neighbour`: the previous leaf's `doc_id` if it shares that node, otherwise null.
    """
    for batch in filter(len, batches):
        paths = to_byte_matrix(
            batch["path"], 1 + forest.max_depth * LABEL_DTYPE.itemsize
        )
        prefixes = paths[:, : 1 + min_depth * LABEL_DTYPE.itemsize]
        matches_previous = np.concatenate(
            [[False], (prefixes[1:] == prefixes[:-1]).all(axis=1)]
        )
        keep_mask = matches_previous | np.roll(matches_previous, -1)
        # Always keep the first and last leaves, since their neighbours may be in other batches.
        keep_mask[[0, -1]] = True
        neighbours = pa.array(
            np.roll(batch["doc_id"].to_numpy(), 1), mask=~matches_previous
        )
        yield batch.append_column("neighbour", neighbours).filter(keep_mask)


def _build_sorted_tries(
    signatures_df: DataFrame, forest: ForestConfig, min_depth: int
) -> DataFrame:
    """Build all trees with a single range-partitioned sort, which also spreads skewed nodes across tasks."""
    path_bytes = forest.max_depth * LABEL_DTYPE.itemsize
    paths = [
        concat(
            lit(bytes([tree])),
            substring("signature", tree * path_bytes + 1, path_bytes),
        )
        for tree in range(forest.n_trees)
    ]
    leaves = signatures_df.select(
        explode(array(*paths)).alias("path"), "doc_id"
    ).orderBy("path", "doc_id")
    return leaves.mapInArrow(
        partial(_find_shared_prefix_leaves, forest, min_depth),
        "path binary, doc_id long, neighbour long",
    )


def _neighbour_similarity_histogram(
    leaves: DataFrame, signatures_df: DataFrame, forest: ForestConfig
) -> dict[float, int]:
    """Count pairs of neighbouring leaves by estimated similarity (the fraction of matching MinHash values)."""
    signature_bytes = forest.n_trees * forest.max_depth * LABEL_DTYPE.itemsize

    @arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                to_byte_matrix(left, signature_bytes).view(LABEL_DTYPE)
                == to_byte_matrix(right, signature_bytes).view(LABEL_DTYPE)
            ).mean(axis=1)
        )

    pairs = to_undirected_edges(leaves.selectExpr("doc_id AS a", "neighbour AS b"))
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            signatures_df.selectExpr(
                f"doc_id AS {side}", f"signature AS signature_{side}"
            ),
            [side],
            "inner",
        )
    return dict(
        pairs.groupBy(estimate_similarity("signature_a", "signature_b"))
        .count()
        .collect()
    )


def find_candidate_nodes(
    signatures_df: DataFrame,
    forest: ForestConfig,
    threshold: float,
    target_recall: float,
) -> DataFrame:
    """Return (`node`, `doc_id`) rows, where documents that share a node are near-duplicate candidates.

    Node depth adapts to the corpus. The tries are first built at the depth where even a pair at the threshold reaches
    the target recall. Neighbours at that depth give an estimate of the similarity distribution of the corpus's similar
    pairs. The final depth is the greatest at which those pairs, plus one pair at the threshold, reach the target.
    """
    leaves = stored(
        _build_sorted_tries(
            signatures_df, forest, forest.depth_for({threshold: 1}, target_recall)
        ),
        "tries",
    )
    # A pair estimated up to three standard errors below the threshold may still be similar.
    margin = (
        3 * (threshold * (1 - threshold) / (forest.n_trees * forest.max_depth)) ** 0.5
    )
    similarity_counts = {threshold: 1}
    for estimate, count in _neighbour_similarity_histogram(
        leaves, signatures_df, forest
    ).items():
        if estimate >= threshold - margin:
            similarity = max(estimate, threshold)
            similarity_counts[similarity] = similarity_counts.get(similarity, 0) + count
    prefix = substring(
        "path",
        1,
        1 + forest.depth_for(similarity_counts, target_recall) * LABEL_DTYPE.itemsize,
    )
    return leaves.select(xxhash64(prefix).alias("node"), "doc_id")
