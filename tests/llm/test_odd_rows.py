"""Contract tests for all document operators: edge-case IDs, duplicate rows, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from paddock.llm.decontamination import find_benchmark_items
from paddock.llm.jaccard_join import jaccard_join
from paddock.llm.language_model import score_texts, train_model
from paddock.llm.line_dedup import remove_repeated_chunks
from paddock.llm.quality import assess_quality
from paddock.llm.secret_scan import find_secrets
from paddock.llm.sharding import assign_shards
from paddock.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import TextGenerator, collect_by_doc_id, create_documents_df

TEXT = "\n".join(TextGenerator(1).lines(3))
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (2, TEXT),
    (None, TEXT),
    (0, TEXT),
    (0, "another"),
    (3, None),
    (None, None),
]


def find_text(docs):
    return find_benchmark_items(
        docs,
        create_documents_df(docs.sparkSession, [(9, TEXT)]).toDF("item_id", "text"),
    )


# Each value is (operator, output column, expected truthiness of that column for each row in ROWS).
OPERATORS = {
    "line_dedup": (remove_repeated_chunks, "n_removed_lines", "001100000"),
    "substring_dedup": (remove_repeated_passages, "n_removed", "001100000"),
    "jaccard_join": (jaccard_join, "n_links", "111100000"),
    "decontamination": (find_text, "matches", "111111000"),
    "quality": (assess_quality, "n_words", "111111100"),
    "language_model": (
        lambda docs: score_texts(docs, train_model(docs, order=2)),
        "n_known",
        "111111111",
    ),
    "secret_scan": (find_secrets, "secrets", "000000000"),
    "sharding": (assign_shards, "n_bytes", "111111100"),
}
INTERNAL_COLUMN_NAMES = "start end count hash chunks label block group depth address row _work0_ _lookup_doc_id a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_rows_and_columns(spark, name):
    operator, output_col, expected_flags = OPERATORS[name]
    docs = create_documents_df(spark, ROWS).withColumn("original", col("text"))
    result = operator(
        docs.withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, output_col], lit("mine"))
        )
    ).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert {
        value
        for column in INTERNAL_COLUMN_NAMES
        for value in result[column].to_pylist()
    } == {"mine"}
    actual = Counter(
        ((row["doc_id"], row["original"]), bool(row[output_col]))
        for row in result.to_pylist()
    )
    assert actual == Counter(zip(ROWS, (flag == "1" for flag in expected_flags)))


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, name, rows):
    operator, output_col, _ = OPERATORS[name]
    assert len(
        operator(create_documents_df(spark, rows, partitions=1)).toArrow()[output_col]
    ) == len(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_processes_long_text_without_truncation(spark, name):
    operator, output_col, _ = OPERATORS[name]
    generator = TextGenerator(2)
    # The password is a dummy value for this test.
    suffix = "\n".join([*generator.lines(12), TEXT, "password=not-a-real-one"])
    many_lines = "\n".join(generator.lines(20_000))
    long_line = generator.prose(200_000)
    texts = [suffix, f"{many_lines}\n{suffix}", f"{long_line}\n{suffix}"]
    rows_by_id = collect_by_doc_id(
        operator(create_documents_df(spark, list(enumerate(texts)))).select(
            "doc_id", output_col
        )
    )
    expected_fns = {
        "n_words": lambda text: len(text.split()),
        "n_known": lambda text: len(text.split()) + 1,
        "n_removed": lambda text: len(suffix.split()),
        "n_links": lambda text: 0,
        "n_bytes": len,
    }
    for doc_id in (1, 2):
        value = rows_by_id[doc_id][output_col]
        assert (
            value == expected_fns[output_col](texts[doc_id])
            if output_col in expected_fns
            else value
        )
