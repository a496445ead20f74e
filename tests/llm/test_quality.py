import re
from collections import Counter

from pyspark.sql.functions import avg, col

from paddock.llm.corpus import read_table
from paddock.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    quality_report,
)
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    create_documents_df,
    split_on_whitespace,
    write_tables,
)
from tests.plans import get_executed_plan


def reference_metrics(text):
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_python_reference(spark, tmp_path):
    generator = TextGenerator(1)
    fragments = ["a", "b", "é😀", "#", "<c>.", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(400)))
        for _ in range(80)
    ]
    repeated_passage = generator.prose(15)
    boundary_texts = [
        generator.prose(49),
        generator.prose(50),
        *(
            f"{repeated_passage} {generator.prose(n)} {repeated_passage}"
            for n in (29, 30)
        ),
    ]
    documents = generator.numbered(
        [
            *texts,
            *boundary_texts,
            generator.prose(60_000, vocabulary=60),
            "echo " * 60_000,
        ]
    )
    actual = collect_by_doc_id(quality_report(spark, write_tables(tmp_path, documents)))
    for doc_id, text in documents:
        assert actual[doc_id].items() >= reference_metrics(text).items()
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_first_failed_rule_classifies_lines(spark):
    expected = {
        "A plain sentence.": None,
        'She said "no."': None,
        "It ends here. Write to someone@example.org": None,
        "これは文です。": None,
        "   ": None,
        "When a > b holds for every pair and b > c holds as well, the order follows.": None,
        "Home | News | Contact us": "navigation",
        "Shop » Shoes » Boots.": "navigation",
        "[ Back to top ]": "navigation",
        "© Someone. All Rights Reserved.": "boilerplate",
        "A long essay may well discuss a privacy policy. " * 5: None,
        "no sentence ends at www.example.org": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "free### stuff$$$ here.": "punctuation",
    }
    failed_rule = first_failed_rule(col("text"), QualityRules())
    assert (
        dict(
            create_documents_df(spark, list(enumerate(expected)))
            .select("text", failed_rule)
            .collect()
        )
        == expected
    )


def test_filters_lines_then_drops_documents_over_loss_threshold(spark):
    valid_line = "This line has exactly sixty-nine characters, and nothing wrong in it."
    documents = [
        (1, f"{'x' * 30}\n{valid_line}"),
        (2, f"{'x' * 31}\n{valid_line}"),
        (3, f"{valid_line}\n\nMenu\nSo is this."),
    ]
    actual = collect_by_doc_id(
        assess_quality(create_documents_df(spark, documents), QualityRules(min_words=5))
    )
    assert [(actual[n]["kept"], actual[n]["lost_chars"]) for n in (1, 2, 3)] == [
        (True, 30),
        (False, 31),
        (True, 4),
    ]
    assert (actual[3]["clean_text"], actual[3]["n_navigation_lines"]) == (
        f"{valid_line}\n\nSo is this.",
        1,
    )


def test_report_agrees_with_labels_without_python_udfs_or_shuffle(spark, data_dirs):
    report_df = quality_report(spark, data_dirs["sf0.01"])
    plan = get_executed_plan(report_df.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )
    labelled_df = report_df.filter("n_words >= 50").join(
        read_table(spark, data_dirs["sf0.01"], "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.95 and pass_rate_by_label[0] < 0.35
