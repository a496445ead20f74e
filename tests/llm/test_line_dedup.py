import pytest
from pyspark.sql.functions import lit, split

from paddock.llm import line_dedup
from paddock.llm.line_dedup import (
    ChunkingConfig,
    split_into_chunks,
    line_dedup_report,
    remove_repeated_chunks,
)
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    write_tables,
)


def collect_chunks(spark, documents, chunking=ChunkingConfig()):
    chunks_df = create_documents_df(spark, documents).select(
        "doc_id", "text", split_into_chunks(split("text", "\n"), chunking)
    )
    return {
        doc_id: [tuple(text.split("\n")[start:end]) for start, end in chunks]
        for doc_id, text, chunks in sorted(chunks_df.collect())
    }


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2)]
)
def test_chunk_boundaries_are_shift_resistant(spark, chunking):
    generator = TextGenerator(1)
    shared_lines = generator.lines(120)
    texts = [
        "\n".join(generator.lines(shift) + shared_lines + generator.lines(3))
        for shift in range(6)
    ]
    chunks_by_id = collect_chunks(spark, list(enumerate(texts)), chunking)
    assert ["\n".join(sum(chunks, ())) for chunks in chunks_by_id.values()] == texts
    assert (
        min(len(chunk) for chunks in chunks_by_id.values() for chunk in chunks)
        == chunking.radius + 1
    )
    assert sum(map(len, set.intersection(*map(set, chunks_by_id.values())))) >= 100


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_keeps_only_first_occurrence_of_each_chunk(
    spark, monkeypatch, all_hashes_collide
):
    if all_hashes_collide:
        monkeypatch.setattr(line_dedup, "_chunk_hash", lambda lines: lit(0))
    generator = TextGenerator(2)
    blocks = [generator.lines(size) for size in (1, 2, 9, 15)]
    texts = [
        "\n".join(
            generator.lines(generator.randrange(4))
            + sum(generator.choices(blocks, k=2), [])
        )
        for _ in range(60)
    ]
    documents = list(
        enumerate(
            [
                *texts,
                *texts[:9],
                "alone.",
                "alone.",
                "\n".join(generator.lines(300) * 2),
            ]
        )
    )
    rows_by_id = collect_by_doc_id(
        remove_repeated_chunks(create_documents_df(spark, documents))
    )
    seen_chunks = set()
    for doc_id, chunks in collect_chunks(spark, documents).items():
        expected_lines = []
        for chunk in chunks:
            expected_lines += () if len(chunk) > 1 and chunk in seen_chunks else chunk
            seen_chunks.add(chunk)
        assert rows_by_id[doc_id]["text"] == "\n".join(expected_lines)
        assert rows_by_id[doc_id]["n_removed_lines"] == sum(map(len, chunks)) - len(
            expected_lines
        )


def test_empties_duplicate_documents_but_ignores_blank_lines_when_chunking(
    spark, tmp_path
):
    texts = ["First.\n\nSecond.\n", "\n\nOnly line.\n\n\n", "\n \n\n", None]
    rows_by_id = collect_by_doc_id(
        line_dedup_report(spark, write_tables(tmp_path, list(enumerate(texts * 2))))
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in range(8)] == [
        *texts,
        "",
        *texts[1:],
    ]
    assert [rows_by_id[doc_id]["n_removed_chunks"] for doc_id in range(8)] == [
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
