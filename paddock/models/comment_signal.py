"""Predict a top-three finish from the memo written after a horse's previous entry."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract_all

from paddock.features.runs import entries, only_finishers
from paddock.functions.keys import HORSE_KEY, MEETING_KEY_LENGTH, RUNNER_KEY, key_prefix
from paddock.functions.parsing import is_non_empty
from paddock.models import holdout
from paddock.operators.sequences import with_previous
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

NGRAM_LENGTHS = (2, 3)
NUM_HASH_FEATURES = 2**16


def extract_char_ngrams(text_col: str) -> Column:
    """Extract all overlapping character bigrams and trigrams, which serve as tokens for text without spaces.

    A regex lookahead finds them in one pass, whereas `substring` would rescan the text for every position.
    """
    return concat(
        *(
            regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))"))
            for length in NGRAM_LENGTHS
        )
    )


def memo_examples(feeds: Feeds) -> DataFrame:
    """Return finishers whose horse has a `memo` from its previous entry. Text is joined after the window functions."""
    memos = feeds["runner_comments"].selectExpr(
        f"{RUNNER_KEY} AS memo_key", "comment_next AS memo"
    )
    return (
        entries(feeds)
        .select(RUNNER_KEY, HORSE_KEY, "race_day")
        .dropna()
        .transform(
            with_previous,
            [HORSE_KEY],
            [RUNNER_KEY],
            [key_prefix(MEETING_KEY_LENGTH)],
            [RUNNER_KEY],
            feeds["race_entries"],
        )
        .transform(only_finishers, feeds)
        .selectExpr(
            RUNNER_KEY,
            "race_day",
            f"previous.{RUNNER_KEY} AS memo_key",
            "finish <= 3 AS top3",
        )
        .filter("memo_key IS NOT NULL")
        .join(memos.filter(is_non_empty("memo")), "memo_key")
    )


def comment_signal_model(
    spark: SparkSession,
    source: Source,
    holdout_from: dt.date = holdout.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on examples before `holdout_from` and score the rest from 0 to 1, using the full memo text.

    Naive Bayes on binary n-gram features trains in a single pass and ranks as well as logistic regression.
    Its scores are suitable for ranking runners but are not calibrated probabilities.
    """
    examples = materialize(
        memo_examples(Feeds(spark, source)), "memo-examples"
    ).withColumns(
        {"grams": extract_char_ngrams("memo"), "label": col("top3").cast("double")}
    )
    stages = [
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(),
    ]
    train_df, holdout_df = holdout.split(examples, holdout_from)
    scored = holdout.fit_classifier(Pipeline(stages=stages), train_df).transform(
        holdout_df
    )
    return scored.select(
        RUNNER_KEY, "memo_key", "top3", holdout.positive_probability().alias("score")
    )
