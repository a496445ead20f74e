"""Self-join documents on the Jaccard similarity of their word shingles and cluster the near duplicates.

1. Exact duplicates are collapsed to one representative, so a group of them costs the same as a single text.
2. An LSH forest generates candidates: representatives that share a node.
3. Candidates are partitioned into *blocks* of bounded size, keeping neighbours together. Two blocks that share a
   node form a *tile*, which one task verifies exactly. This spreads a large cluster of near duplicates over many
   tiles, assigns each pair to only one tile, and never materializes pairs as rows.
4. Each tile returns the link count and tile-local cluster of its documents. Overlapping clusters are then merged.

Clustering alone needs far fewer tiles than counting links, because pairs already in the same cluster can be skipped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from paddock.llm.corpus import (
    distinct_documents,
    read_table,
    stored,
    join_document_results,
)
from paddock.llm.lsh_forest import (
    ForestConfig,
    find_candidate_nodes,
    tokenize_for_shingling,
    signatures,
)
from paddock.llm.words import dictionary_encode_rows, find_run_boundaries, runs
from paddock.operators.components import connected_components, to_undirected_edges
from paddock.operators.joins import lookup
from paddock.session import delete_materialized

# Approximate block size limits. A block holds fewer documents if it reaches the shingle limit first.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 500, 400_000

LABEL_PROPAGATION_STEPS = 2
MATMUL_CHUNK_SHINGLES = 2048

LINK_SCHEMA = "doc_id long, n_links long, root long"


def _propagate_labels(members: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return each candidate's `nodes`, `load` (its weight in a block) and `label` (the minimum id within a few hops)."""
    members = members.withColumn("label", col("doc_id"))
    for _ in range(LABEL_PROPAGATION_STEPS):
        node_stats = members.groupBy("node").agg(
            F.min("label").alias("least"), count("*").alias("size")
        )
        grouped_by_doc = lookup(
            members, node_stats.filter("size > 1"), ["node"], "inner"
        ).groupBy("doc_id")
        labelled = stored(
            grouped_by_doc.agg(
                collect_list("node").alias("nodes"), F.min("least").alias("label")
            ),
            "labels",
        )
        members = labelled.select(explode("nodes").alias("node"), "doc_id", "label")

    load = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    return labelled.join(
        representatives.select("doc_id", "copies", load.alias("load")), "doc_id"
    )


def _assign_blocks(labelled: DataFrame) -> DataFrame:
    """Add a `block` column that hash-partitions each label's candidates into blocks of bounded load."""
    block_counts = labelled.groupBy("label").agg(
        ceil(F.sum("load") / BLOCK_SHINGLES).alias("parts")
    )
    block_id = xxhash64("label", pmod(xxhash64("doc_id"), col("parts")))
    return (
        lookup(labelled, block_counts, ["label"])
        .withColumn("block", block_id)
        .drop("parts")
    )


def _explode_nodes(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("node", explode("nodes")).drop("nodes")


def _assign_tiles(members: DataFrame, other_members: DataFrame) -> DataFrame:
    """Assign each member to the tiles (`low`, `high` block pairs) where it shares a node with `other_members`."""
    node_blocks = other_members.select("node", col("block").alias("other")).distinct()
    tile_key = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    return lookup(members, node_blocks, ["node"], "inner").select(
        "doc_id", "copies", "block", *tile_key
    )


def _build_tiles(members: DataFrame, member_filter: Column | None = None) -> DataFrame:
    """Return tile assignments covering all pairs that share a node, or only those with a `member_filter` match."""
    if member_filter is None:
        return _assign_tiles(members, members).distinct()
    selected = members.filter(member_filter)
    return (
        _assign_tiles(members, selected)
        .union(_assign_tiles(selected, members.filter(~member_filter)))
        .distinct()
    )


def _compute_jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each left text with each right text, comparing words, not hashes."""
    words = tokenize_for_shingling(texts, shingle_words)
    codes = words.vocabulary.dictionary_encode().indices.to_numpy()[words.codes]
    windows = np.lib.stride_tricks.sliding_window_view(codes, shingle_words)[
        words.window_starts(shingle_words)
    ]
    text_indices = np.repeat(np.arange(len(texts)), words.window_counts(shingle_words))
    postings = np.sort(
        dictionary_encode_rows(windows)[0].astype(np.int64) * len(texts) + text_indices
    )
    shingles, text_indices = np.divmod(
        postings[find_run_boundaries(postings)[:-1]], len(texts)
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_indices = text_indices[is_shared[shingles]]
    intersection_sizes = np.zeros((len(left), len(right)))
    for chunk in runs(columns // MATMUL_CHUNK_SHINGLES):
        chunk_columns = columns[chunk] % MATMUL_CHUNK_SHINGLES
        incidence = np.zeros((len(texts), chunk_columns[-1] + 1), np.float32)
        incidence[text_indices[chunk], chunk_columns] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the minimum row index in its connected component."""
    roots = np.arange(len(adjacency))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = min_roots[min_roots]
    return roots


def _verified(threshold: float, shingle_words: int, tile: pa.Table) -> pa.Table:
    """Return each linked document's link count (including exact duplicates) and minimum connected id in the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        _compute_jaccard_matrix(
            tile["text"].combine_chunks(), left, right, shingle_words
        )
        >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ tile["copies"].to_numpy()
    columns = {
        "doc_id": doc_ids,
        "n_links": n_links,
        "root": doc_ids[_find_component_roots(adjacency)],
    }
    return pa.table(columns).filter(n_links > 0)


def _merge_tile_links(tile_links: DataFrame) -> DataFrame:
    """Merge per-tile results into a total `n_links` and a global `class_id` for each linked representative."""
    aggregations = F.sum("n_links").alias("n_links"), F.min("root").alias("a")
    doc_links = stored(tile_links.groupBy("doc_id").agg(*aggregations), "links")
    overlaps = tile_links.join(doc_links, "doc_id").select("a", col("root").alias("b"))
    components = connected_components(stored(to_undirected_edges(overlaps), "overlaps"))
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    root_clusters = lookup(components, cluster_ids, ["component"]).select(
        col("node").alias("a"), "class_id"
    )
    return lookup(doc_links, root_clusters, ["a"]).select(
        "doc_id", "n_links", coalesce("class_id", "a").alias("class_id")
    )


def _find_duplicate_clusters(
    blocks: DataFrame, verify_tiles: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the same clusters as full verification, using only the tiles that can affect them. Links are undercounted.

    The first pass compares each node's members with one of its blocks, the `hub`, which connects a dense cluster in
    linear time. Outside the hub, the only unresolved pairs are then those with an outlier (`is_stray`): a member
    that is not in the node's largest cluster. The second pass puts outliers in separate blocks, so that a few
    outliers in every block do not force all tiles to be verified.
    """
    members = _explode_nodes(blocks)
    members = lookup(
        members,
        members.groupBy("node").agg(F.min("block").alias("hub")),
        ["node"],
        "inner",
    )
    members = stored(members, "members")
    hub_links = verify_tiles(_build_tiles(members, col("block") == col("hub")))
    clusters = stored(_merge_tile_links(hub_links), "classes")

    non_hub = members.filter("block != hub").groupBy(
        "doc_id", "copies", "load", "label"
    )
    non_hub = non_hub.agg(collect_list("node").alias("nodes")).join(
        clusters.drop("n_links"), "doc_id", "left"
    )
    non_hub = stored(
        non_hub.withColumn("class_id", coalesce("class_id", "doc_id")), "members"
    )
    delete_materialized(members)
    with_cluster_sizes = _explode_nodes(
        lookup(non_hub, non_hub.groupBy("class_id").count(), ["class_id"], "inner")
    )
    largest_cluster = F.max(struct("count", "class_id"))["class_id"].alias("largest")
    node_stats = with_cluster_sizes.groupBy("node").agg(
        largest_cluster, (F.min("class_id") < F.max("class_id")).alias("is_open")
    )
    unresolved_nodes = stored(node_stats.filter("is_open").drop("is_open"), "nodes")
    if unresolved_nodes.isEmpty():
        return clusters

    node_memberships = collect_list(
        struct("node", (col("class_id") != col("largest")).alias("is_stray"))
    )
    unresolved_docs = lookup(
        _explode_nodes(non_hub), unresolved_nodes, ["node"], "inner"
    ).groupBy("doc_id", "copies", "load", "label")
    split_label = xxhash64("label", array_max("places.is_stray"))
    unresolved_docs = stored(
        _assign_blocks(
            unresolved_docs.agg(node_memberships.alias("places")).withColumn(
                "label", split_label
            )
        ),
        "blocks",
    )
    members = unresolved_docs.select("doc_id", "copies", "block", inline("places"))
    outlier_links = verify_tiles(_build_tiles(members, col("is_stray")))
    return (
        clusters
        if outlier_links.isEmpty()
        else _merge_tile_links(hub_links.union(outlier_links))
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    target_recall: float = 0.99999,
    forest: ForestConfig = ForestConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Add each document's near-duplicate count (`n_links`) and the minimum id in its cluster (`class_id`).

    Two documents are linked if the Jaccard similarity of their lower-cased word shingle sets is at least
    `threshold`, and a cluster is a connected component of these links. Every link is verified, and the expected
    fraction of missed links is at most 1 - `target_recall`. Counting the links among n distinct near duplicates
    takes O(n^2) work, spread over many tasks. If `count_links` is false, only `class_id` is added. Its values are
    the same, and the work is linear in the size of a cluster whose members are all similar to each other.

    A text shorter than a shingle is treated as a single shingle, and long texts are never truncated. A row has no
    links and forms its own cluster if its text is null or blank, or if its id is null or shared by different texts.
    Duplicate rows count as one document and all receive its result. Other columns are preserved unless their name
    matches an output column. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    documents = distinct_documents(docs)
    doc_signatures = stored(signatures(documents, forest, shingle_words), "signatures")
    shared_columns = [
        any_value(name).alias(name) for name in ("n_shingles", "signature")
    ]
    deduplicated = doc_signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *shared_columns
    )
    representatives = stored(deduplicated, "signatures")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped_by_tile = documents.join(tiles.hint("shuffle_hash"), "doc_id").groupBy(
            "low", "high"
        )
        links = grouped_by_tile.applyInArrow(
            lambda tile: _verified(threshold, shingle_words, tile), LINK_SCHEMA
        )
        return stored(links, "links")

    blocks = stored(
        _assign_blocks(
            _propagate_labels(
                find_candidate_nodes(representatives, forest, threshold, target_recall),
                representatives,
            )
        ),
        "blocks",
    )
    doc_links = (
        _merge_tile_links(verify_tiles(_build_tiles(_explode_nodes(blocks))))
        if count_links
        else _find_duplicate_clusters(blocks, verify_tiles)
    )
    delete_materialized(documents, blocks)

    clusters = representatives.join(doc_links, "doc_id", "left").select(
        "fingerprint",
        coalesce("class_id", "doc_id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
    )

    def build_cluster_fields(doc_result: Column) -> Column:
        class_id = coalesce(doc_result["class_id"], col("doc_id").cast("long"))
        n_links = (
            [zeroifnull(doc_result["n_links"]).alias("n_links")] if count_links else []
        )
        return struct(class_id.alias("class_id"), *n_links)

    members = lookup(
        doc_signatures.select("doc_id", "fingerprint"),
        clusters.filter("n_links > 0"),
        ["fingerprint"],
        "inner",
    )
    return join_document_results(
        docs, members.drop("fingerprint"), build_cluster_fields
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, using five-word shingles and a 0.8 threshold."""
    return jaccard_join(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )
