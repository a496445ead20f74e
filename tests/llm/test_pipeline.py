from pyspark.sql.functions import lit

import corpus_pipeline
from paddock.llm.corpus import read_table, stored
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, write_tables


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    clean_text, menu_page_body, duplicate_row_text, null_id_text = (
        "\n".join(generator.lines(12)) for _ in range(4)
    )
    footer = generator.lines(20)
    single_line = f"{generator.prose(300)} end."
    benchmark_item = generator.prose(30)
    documents = [
        (1, clean_text),
        (2, f"Home | News | Shop\n{menu_page_body}"),
        (3, generator.prose(80).replace(" ", " | ")),
        (4, clean_text),
        *((doc_id, "\n".join(generator.lines(12) + footer)) for doc_id in (5, 6)),
        (7, single_line),
        (8, f"Changed {single_line}"),
        (9, f"{generator.prose(40)} {benchmark_item} {generator.prose(40)}."),
        (10, "\n".join(generator.lines(5000))),
        *[(11, duplicate_row_text)] * 2,
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    data_dir = write_tables(tmp_path, documents, [(1, benchmark_item)])
    conflicting_columns = [
        "kept",
        "clean_text",
        "class_id",
        "contaminated",
        "others",
        "length",
    ]
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    columns = docs_df.columns
    expected_ids = {1, 2, 4, 5, 6, 7, 8, 9, 10, 11, None}

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_id in zip(filter_stages, [3, 4, 8, 9], strict=True):
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        expected_ids = expected_ids - {dropped_id}
        rows = docs_df.collect()
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in rows} == expected_ids
            and len(rows) == len(expected_ids) + 1
        )
        assert all(
            row.n_chars == len(row.text) and set(row[3:]) == {"mine"} for row in rows
        )

    texts = {row.doc_id: row.text for row in rows}
    assert (texts[1], texts[2], texts[11], texts[None]) == (
        clean_text,
        menu_page_body,
        duplicate_row_text,
        null_id_text,
    )
    assert footer[10] in texts[5] and footer[10] not in texts[6]
    pieces = pack_stage(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == expected_ids
    assert set(corpus_pipeline.run(spark, data_dir).collect()) == set(pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
