"""Compare each report with its reference SQL query, which DuckDB evaluates without hashing, indexes or batching."""

import pytest

from paddock.llm.jaccard_join import near_duplicate_report
from paddock.llm.language_model import language_model_report
from paddock.llm.quality import quality_report
from paddock.llm.secret_scan import secret_report
from paddock.llm.substring_dedup import substring_dedup_report
from tests.comparison import assert_matches_sql
from tests.llm.made_up import TextGenerator, write_tables

# Maps each query name to its report function and the report columns that cannot be expressed in SQL.
REPORTS = {
    "near_duplicate_classes": (near_duplicate_report, []),
    "words_without_repeats": (substring_dedup_report, []),
    "quality_verdicts": (quality_report, []),
    "unigram_scores": (language_model_report, ["score", "perplexity"]),
    "pattern_secrets": (secret_report, ["spans"]),
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    generator = TextGenerator(11)
    page = "\n".join(generator.lines(20))
    # These credentials are fake test data.
    secrets = f"é😀 Password: 'not-a-real-one' token=short AKIA{'X' * 12} AKIA{'X' * 11} {'0f' * 16} {'e' * 31}"
    texts = [
        page,
        page,
        page.upper(),
        generator.edited(page, 2),
        f"Home | News | Shop\r\n{page}\n{page}",
        secrets,
    ]
    documents = generator.numbered([*texts, "ab " * 90, "one", "ONE"])
    null_or_duplicate_id_docs = [
        documents[0],
        (None, page),
        (None, None),
        (5, page),
        (5, "another"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents + null_or_duplicate_id_docs
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_documents(spark, data_dirs, name):
    report_fn, excluded_columns = REPORTS[name]
    assert_matches_sql(
        report_fn(spark, data_dirs["sf0.01"]).drop(*excluded_columns),
        data_dirs["sf0.01"],
        f"llm/{name}",
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_edge_case_documents(spark, odd_corpus, name):
    report_fn, excluded_columns = REPORTS[name]
    assert_matches_sql(
        report_fn(spark, odd_corpus).drop(*excluded_columns), odd_corpus, f"llm/{name}"
    )
