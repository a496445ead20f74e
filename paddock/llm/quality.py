"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All logic uses row-level column expressions, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from paddock.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    evaluate_once,
    read_table,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = f"[.!?…][\"'”’»)\\]]*(?:[{WHITESPACE_CHARS}]|$)|[。！？]"
SYMBOL_RUN_PATTERN = "[#*$%&|<>!?~^=_]{2,}"
MENU_SEPARATOR_PATTERN = " [|>»›·•/](?= |$)"

# Common site navigation labels, and phrases that mark a short line as boilerplate.
MENU_ITEMS = (
    "home",
    "menu",
    "next",
    "previous",
    "back",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "log in",
    "login",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "search",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. The `*_share` fields are percentages."""

    min_menu_separators: int = 2
    max_words_per_menu_item: int = 3
    menu_items: Sequence[str] = MENU_ITEMS
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    max_stray_share: int = 10
    max_lost_share: int = 30
    min_words: int = 50
    max_repeat_share: int = 50


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "(?iu:" + ("|".join(f"\\Q{phrase}\\E" for phrase in phrases) or "(?!)") + ")"


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `LINE_RULES` that the line fails, or null if it passes. Blank lines pass.

    - navigation: the line consists of short items between separators, or a single menu item.
    - boilerplate: the line is short and contains a boilerplate phrase.
    - punctuation: the line has no sentence terminator, or too much of it is symbol runs such as `!!` or `###`.
    """

    def is_menu(n_separators: Column) -> Column:
        n_words = regexp_count(line, lit(WORD_PATTERN)) - n_separators
        has_short_items = n_words <= rules.max_words_per_menu_item * (n_separators + 1)
        return (n_separators >= rules.min_menu_separators) & has_short_items

    length = F.length(line).cast("long")
    is_single_menu_item = line.rlike(
        f"^\\P{{L}}*+{_build_phrase_pattern(rules.menu_items)}\\P{{L}}*$"
    )
    symbol_run_chars = F.length(
        array_join(regexp_extract_all(line, lit(SYMBOL_RUN_PATTERN), 0), "")
    ).cast("long")
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_single_menu_item
            | evaluate_once(regexp_count(line, lit(MENU_SEPARATOR_PATTERN)), is_menu),
            "navigation",
        )
        .when(
            (length <= rules.max_boilerplate_chars)
            & line.rlike(_build_phrase_pattern(rules.boilerplate)),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            | (100 * symbol_run_chars > rules.max_stray_share * length),
            "punctuation",
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""
    first_words = F.slice(
        words, 1, greatest(size(words) - REPEAT_NGRAM_SIZE + 1, lit(0))
    )

    def build_ngram(first_word: Column, start: Column) -> Column:
        text = concat_ws(
            " ",
            first_word,
            *(words[start + offset] for offset in range(1, REPEAT_NGRAM_SIZE)),
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_repeated_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        return array_distinct(
            flatten(
                transform(
                    starts, lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1)
                )
            )
        )

    return size(
        evaluate_once(
            sort_array(transform(first_words, build_ngram)), find_repeated_positions
        )
    )


def _compute_word_metrics(words: Column) -> Column:
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _compute_line_metrics(lines: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["failed"] == rule))

    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_dup_lines": evaluate_once(
            non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        "lost_chars": F.length(
            array_join(
                F.filter(lines, lambda line: line["failed"].isNotNull())["text"], ""
            )
        ),
    }
    clean_text = array_join(
        F.filter(lines, lambda line: line["failed"].isNull())["text"], "\n"
    )
    return struct(
        *(value.cast("long").alias(name) for name, value in metrics.items()),
        clean_text.alias("clean_text"),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text` (the text with failing lines removed), a `kept` flag and the metrics behind it.

    Input metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words in trigrams that occur more than once). Cleaning metrics: `n_RULE_lines` for
    each rule in `LINE_RULES`, and `lost_chars`. `base_failed` flags a text that is too short or too repetitive; any
    other text is kept unless it loses more than `max_lost_share` percent of its characters.

    Null text is treated as empty and is therefore rejected. Texts are never truncated, and a percentage exactly at
    its threshold passes. Rows are evaluated independently, regardless of ID. Other columns are preserved unless an
    output column has the same name. Empty input returns an empty result.
    """
    text = text_or_empty()
    lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_failed_rule(line, rules).alias("failed")
        ),
    )
    metrics_df = with_struct_fields(
        with_struct_fields(
            docs, evaluate_once(extract_words(text), _compute_word_metrics)
        ),
        evaluate_once(lines, _compute_line_metrics),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_share * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_share * F.length(
        text
    ).cast("long")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, the number of lines removed by each rule, and whether it is kept."""
    return assess_quality(read_table(spark, sf_dir, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
    )
