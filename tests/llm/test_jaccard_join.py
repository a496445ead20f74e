from itertools import combinations

import numpy as np
import pytest

from paddock.llm import jaccard_join as join
from paddock.llm.jaccard_join import jaccard_join, near_duplicate_report
from paddock.llm.lsh_forest import LABEL_DTYPE, ForestConfig, signatures
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_on_whitespace,
    write_tables,
)


def brute_force_jaccard_classes(documents, threshold=0.8, shingle_size=5):
    shingles = {}
    for doc_id, text in documents:
        words = [word.lower() for word in split_on_whitespace(text)]
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    classes = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                classes[a] | classes[b],
            )
            classes.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingles}


def collect_memberships(df):
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_doc_id(df).items()
    }


def test_report_matches_brute_force(spark, tmp_path):
    generator = TextGenerator(1)
    originals = [generator.prose(generator.randint(40, 200)) for _ in range(25)]
    texts = [
        generator.edited(generator.choice(originals), generator.randrange(4))
        for _ in range(150)
    ]
    short_text = generator.prose(8)
    long_text = generator.prose(70_000)
    texts += [
        short_text,
        f"{short_text} ninth",
        originals[0].upper(),
        "one",
        "ONE",
        "one two",
        long_text,
        generator.edited(long_text, 900),
    ]
    documents = generator.numbered([*texts, "", None])
    assert collect_memberships(
        near_duplicate_report(spark, write_tables(tmp_path, documents))
    ) == brute_force_jaccard_classes(documents)


def test_finds_all_links_in_dense_clusters_and_chains_across_tiles(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(join, "BLOCK_DOCUMENTS", 20)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    generator = TextGenerator(2)
    base_text = generator.prose(60)
    chain_words = generator.words(400)
    cluster = [generator.edited(base_text, generator.randrange(4)) for _ in range(200)]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 8)]
    documents = generator.numbered([*cluster, *chain, *[base_text] * 150])
    result_df = jaccard_join(
        create_documents_df(spark, documents), threshold=0.7, shingle_words=3
    )
    assert collect_memberships(result_df) == brute_force_jaccard_classes(
        documents, 0.7, 3
    )


def run_and_count_comparisons(spark, monkeypatch, documents, **options):
    """Run the join without link counts and return each document's class ID and the number of pairs compared."""
    comparison_count = spark.sparkContext.accumulator(0)
    original_verify = join._verified

    def count_and_verify(threshold, shingle_words, tile):
        blocks = tile["block"].to_pylist()
        comparison_count.add(
            blocks.count(tile["low"][0].as_py()) * blocks.count(tile["high"][0].as_py())
        )
        return original_verify(threshold, shingle_words, tile)

    monkeypatch.setattr(join, "_verified", count_and_verify)
    result_df = jaccard_join(
        create_documents_df(spark, documents), count_links=False, **options
    )
    assert result_df.columns == ["doc_id", "text", "class_id"]
    return (
        dict(result_df.select("doc_id", "class_id").collect()),
        comparison_count.value,
    )


def test_class_only_mode_keeps_links_between_non_hub_documents(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(join, "BLOCK_DOCUMENTS", 4)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator(3)
    # Every pair of texts is a candidate, but only pairs with the same suffix meet the similarity threshold.
    prefix = generator.prose(40)
    suffixes = [generator.prose(8) for _ in range(25)]
    near_duplicates = [
        f"{prefix} {suffix} {generator.prose(1)}"
        for suffix in suffixes
        for _ in range(2)
    ]
    documents = generator.numbered(
        [*near_duplicates, *near_duplicates[:3], f"{prefix} {generator.prose(9)}"]
    )
    classes, _ = run_and_count_comparisons(
        spark, monkeypatch, documents, forest=ForestConfig(n_trees=8, max_depth=1)
    )
    assert classes == {
        doc_id: class_id
        for doc_id, (class_id, _) in brute_force_jaccard_classes(documents).items()
    }


def test_class_only_mode_avoids_all_pairs_comparison_in_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "BLOCK_DOCUMENTS", 20)
    generator = TextGenerator(4)
    base_text = generator.prose(100)
    cluster = [f"{base_text} own{i}" for i in range(3000)]
    outliers = [f"{base_text} {generator.prose(30)}" for _ in range(30)]
    classes, comparison_count = run_and_count_comparisons(
        spark, monkeypatch, list(enumerate(cluster + outliers))
    )
    assert classes == {
        doc_id: 0 if doc_id < len(cluster) else doc_id
        for doc_id in range(len(cluster + outliers))
    }
    assert len(cluster) <= comparison_count < 150 * len(cluster)


def test_signature_collision_rate_matches_jaccard_similarity(spark):
    word_lists = [TextGenerator(seed).words(100) for seed in range(200)]
    documents = list(
        enumerate(
            " ".join(part) for words in word_lists for part in (words[:90], words[10:])
        )
    )
    rows_by_id = collect_by_doc_id(
        signatures(
            create_documents_df(spark, documents), ForestConfig(), shingle_words=1
        )
    )
    labels = np.array(
        [
            np.frombuffer(rows_by_id[doc_id]["signature"], LABEL_DTYPE)
            for doc_id, _ in documents
        ]
    )
    collisions = (labels[::2] == labels[1::2]).reshape(-1, ForestConfig().max_depth)
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions[:, :5].all(axis=1).mean() == pytest.approx(0.8**5, abs=0.02)


def test_selects_longest_prefix_that_meets_target_recall():
    forest = ForestConfig()
    assert forest.depth_for({0.8: 1}, 0.99999) == 5
    assert forest.depth_for({0.8: 1, 0.95: 1000}, 0.99999) == 8
    assert forest.depth_for({0.8: 1}, 0.999) == 7
    with pytest.raises(ValueError, match="too few"):
        ForestConfig(n_trees=2).depth_for({0.5: 1}, 0.99)
