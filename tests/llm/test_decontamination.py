import numpy as np
import pytest

from paddock.llm import decontamination
from paddock.llm.decontamination import (
    MatchConfig,
    contamination_report,
    find_benchmark_items,
)
from paddock.llm.simhash import HammingIndex, fingerprint, compute_window_fingerprints
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    write_tables,
)
from tests.plans import get_executed_plan


def search(spark, texts, items, config=MatchConfig()):
    benchmark_df = create_documents_df(spark, list(enumerate(items))).withColumnRenamed(
        "doc_id", "item_id"
    )
    rows_by_id = collect_by_doc_id(
        find_benchmark_items(
            create_documents_df(spark, list(enumerate(texts))), benchmark_df, config
        )
    )
    return [rows_by_id[doc_id]["matches"] for doc_id in range(len(texts))]


@pytest.mark.parametrize("radius", [0, 3, 9, 15, 20])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) * 0.4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 3000) ^ noise
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = {
        (distances[query, entry], query, entry)
        for query, entry in np.argwhere(distances <= radius)
    }
    assert set(HammingIndex(fingerprints, radius).search(queries)) == expected != set()


def test_sliding_window_fingerprints_match_direct_computation():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 9000, np.uint64)
    weights = rng.integers(1, 5, 9000, np.int8)
    for size, fingerprints in compute_window_fingerprints(
        hashes, weights, [1, 30, 8990, 9001]
    ).items():
        windows = (slice(start, start + size) for start in range(9001 - size))
        assert fingerprints.tolist() == [
            fingerprint(hashes[window], weights[window]) for window in windows
        ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_finds_verbatim_items_at_correct_offsets(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    generator = TextGenerator(1)
    items = [generator.prose(size) for size in [*range(8, 70), 700]]
    starts = [65_530, *(generator.choice([0, 1, 40]) for _ in items[1:])]
    texts = [
        f"{generator.prose(n)} {item} {generator.prose(generator.choice([0, 30]))}"
        for n, item in zip(starts, items)
    ]
    assert search(spark, texts, items) == [
        [
            {
                "item_id": item_id,
                "similarity": 1.0,
                "start": start,
                "end": start + len(item.split()),
            }
        ]
        for item_id, (start, item) in enumerate(zip(starts, items))
    ]


def test_finds_edited_items_without_false_positives(spark):
    generator = TextGenerator(2)
    template = generator.prose(25)
    items = [generator.prose(40) for _ in range(100)] + [
        f"{template} {generator.prose(8)}" for _ in range(20)
    ]
    edited = [
        f"{generator.prose(50)} {generator.edited(item, 2)} {generator.prose(50)}"
        for item in items[:100]
    ]
    variants = [items[0].upper().replace(" ", "!! |\n"), items[1].rpartition(" ")[0]]
    shuffled = " ".join(sorted(items[2].split()))
    fragment = " ".join(items[3].split()[:13])
    clean = [
        generator.prose(500),
        f"{template} {generator.prose(8)}",
        shuffled,
        f"{fragment} {generator.prose(50)}",
        *EDGE_CASE_TEXTS,
    ]
    matched_ids = [
        [match["item_id"] for match in matches]
        for matches in search(spark, edited + variants + clean, items)
    ]
    assert sum(matched_ids[item_id] == [item_id] for item_id in range(100)) >= 95
    assert matched_ids[100:] == [[0], [1], *[[]] * len(clean)]


def test_similarity_is_weighted_jaccard_index(spark):
    item = " ".join(f"w{i}" for i in range(41))
    text = item.replace("w20", "other")
    items = [item, "w0 w1 " + TextGenerator(3).prose(20)]
    intersection, union = 3 + 37 * 4, 3 + 41 * 4
    assert (
        search(spark, [text], items, MatchConfig(threshold=intersection / union))[0][0][
            "similarity"
        ]
        == intersection / union
    )
    assert search(spark, [text], items, MatchConfig(threshold=0.91)) == [[]]


def test_weights_are_independent_of_benchmark_block_size(spark, monkeypatch):
    generator = TextGenerator(6)
    template = generator.prose(30)
    items = [*(f"{template} {generator.prose(8)}" for _ in range(8)), "?"]
    texts = [
        *(generator.edited(item, 1) for item in items[:8]),
        f"{template} {generator.prose(8)}",
        *EDGE_CASE_TEXTS,
    ]
    single_block_matches = search(spark, texts, items)
    assert all(single_block_matches[:8]) and not any(single_block_matches[8:])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    assert search(spark, texts, items) == single_block_matches


def test_report_handles_duplicate_null_and_short_benchmark_items(spark, tmp_path):
    first = TextGenerator(4).prose(20)
    second = TextGenerator(5).prose(20)
    benchmark = [
        (7, first),
        (7, first),
        (None, second),
        (8, None),
        (9, ""),
        (10, "too short"),
    ]
    documents = [(1, f"{first} {second}"), (2, first), (3, "too short")]
    report_df = contamination_report(
        spark, write_tables(tmp_path, documents, benchmark)
    )
    assert "Exchange" not in get_executed_plan(report_df)
    assert sorted(report_df.collect()) == [
        (1, True, 2, None, 1.0),
        (2, True, 1, 7, 1.0),
        (3, False, 0, None, None),
    ]
    assert (
        search(spark, [first], []) == search(spark, [first], ["?", "too short"]) == [[]]
    )
