import hashlib
from collections import Counter

import pytest

from paddock.llm import parcels, substring_dedup, words
from paddock.llm.substring_dedup import remove_repeated_passages, substring_dedup_report
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_on_whitespace,
    write_tables,
)


def windows(text, size):
    doc_words = split_on_whitespace(text)
    return [
        tuple(doc_words[start : start + size])
        for start in range(len(doc_words) - size + 1)
    ]


def brute_force_dedup(documents, window_size):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(documents):
        removed_positions = set()
        for start, window in enumerate(windows(text, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(split_on_whitespace(text))
            if position not in removed_positions
        ]
    return retained_words


def test_report_matches_brute_force(spark, tmp_path):
    generator = TextGenerator(1)
    passages = [generator.prose(size) for size in (19, 20, 21, 55, 90)]
    texts = [
        f"{generator.prose(generator.randrange(30))} {generator.choice(passages)}\n{generator.prose(5)}"
        for _ in range(40)
    ]
    documents = generator.numbered(
        [*texts, *texts[:5], "echo " * 45, f"{generator.prose(60_000)} {passages[3]}"]
    )
    actual = collect_by_doc_id(
        substring_dedup_report(spark, write_tables(tmp_path, documents))
    )

    counts_by_size = {
        size: Counter(w for _, text in documents for w in windows(text, size))
        for size in (20, 40, 80)
    }
    for (doc_id, text), retained_words in zip(
        sorted(documents), brute_force_dedup(documents, 20).values()
    ):
        repeated_sizes = [
            size
            for size, counts in counts_by_size.items()
            if any(counts[w] > 1 for w in windows(text, size))
        ]
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_words": len(split_on_whitespace(text)),
            "n_removed": len(split_on_whitespace(text)) - len(retained_words),
            "kept_sha256": hashlib.sha256(
                " ".join(retained_words).encode()
            ).hexdigest(),
            "longest_repeat": max(repeated_sizes, default=0),
        }


def test_result_is_unchanged_with_many_groups_shuffle_rounds_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_GROUP", 150)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "CHUNK_RECORDS", 40)
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    generator = TextGenerator(2)
    documents = generator.numbered(
        generator.prose(generator.randrange(80), vocabulary=7) for _ in range(80)
    )
    actual = collect_by_doc_id(
        remove_repeated_passages(
            create_documents_df(spark, documents), window=4, seed=1
        )
    )
    assert {
        doc_id: split_on_whitespace(row["text"]) for doc_id, row in actual.items()
    } == brute_force_dedup(documents, 4)


def test_preserves_whitespace_in_retained_text(spark):
    actual = collect_by_doc_id(
        remove_repeated_passages(
            create_documents_df(spark, [(1, " a b\tc "), (2, "x\n\na  b c y\tz")]),
            window=3,
            seed=3,
        )
    )
    assert [actual[1]["text"], actual[2]["text"]] == [" a b\tc ", "x\n\ny\tz"]
    assert actual[2]["removed_spans"] == [{"start": 1, "end": 4}]


def test_window_must_be_power_of_two_multiple_of_seed(spark):
    with pytest.raises(ValueError, match="power of two"):
        remove_repeated_passages(create_documents_df(spark, []), window=30, seed=10)
