"""Predict a runner's finish time from the race conditions and the horse's previous runs."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
)

from paddock.features.runs import timed_runs
from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, RUNNER_KEY, VENUE_KEY
from paddock.functions.labels import Columns, decode
from paddock.models import holdout
from paddock.operators.history import build_daily_history, preceding_days_window
from paddock.operators.joins import lookup
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

# Maximum absolute log ratio of a run's pace to the overall pace. Larger values are timing errors and are clipped.
PACE_LIMIT = 0.4

# Shrink a horse's form toward zero by adding this many pseudo-observations with zero residual.
PRIOR_RUNS = 2

CONDITIONS = {
    VENUE_KEY: codes.VENUES,
    "babajotai_code": codes.GOING,
    "tenko_code": codes.WEATHER,
    "flat_or_jump": codes.FLAT_OR_JUMP,
}


def _clip_pace(pace: Column) -> Column:
    return greatest(least(pace, lit(PACE_LIMIT)), lit(-PACE_LIMIT))


def _condition_features() -> Columns:
    """Build distance, class and one-hot features, with interaction terms because rain slows turf but speeds up dirt."""
    is_turf = expr(f"if(surface = '{codes.TURF}', 1, 0)")
    log_distance = expr("ln(least(greatest(distance, 800), 5000) / 1600)")
    indicators = {
        f"{column}_{code}": expr(f"if({column} = '{code}', 1, 0)")
        for column, categories in CONDITIONS.items()
        for code in categories
    }
    return {
        "turf": is_turf,
        "length": log_distance,
        "length_squared": log_distance * log_distance,
        "turf_length": is_turf * log_distance,
        "class_level": coalesce(decode("race_class", codes.CLASS_LEVEL), lit(2)),
        **indicators,
        **{
            f"turf_going_{code}": is_turf * indicators[f"babajotai_code_{code}"]
            for code in codes.GOING
        },
    }


def _with_predicted_pace(
    runs: DataFrame, inputs: list[str], name: str, holdout_from: dt.date
) -> DataFrame:
    """Add a ridge regression prediction of `pace`. The normal equation solver needs one pass over the training set."""
    stages = [
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(
            labelCol="pace", predictionCol=name, solver="normal", regParam=1e-6
        ),
    ]
    train_df, _ = holdout.split(runs, holdout_from)
    return (
        holdout.fit(Pipeline(stages=stages), train_df).transform(runs).drop("features")
    )


def _prior_form_features(days: WindowSpec) -> Columns:
    prior_days = preceding_days_window(days)
    return {
        "form": F.sum("surprise").over(prior_days)
        / (F.sum("runs").over(prior_days) + PRIOR_RUNS),
        "last_form": lag(col("surprise") / col("runs")).over(days),
    }


def finish_time_model(
    spark: SparkSession,
    source: Source,
    holdout_from: dt.date = holdout.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on runs before `holdout_from` and predict the time of every timed finisher on or after that date.

    The baseline applies the overall pace of the training set to every race. The model predicts a run's log pace
    relative to that baseline in two stages: first from the race conditions, then also from the horse's
    first-stage residuals on earlier days.
    """
    runs = timed_runs(Feeds(spark, source)).filter(
        "race_day IS NOT NULL AND distance > 0"
    )
    input_cols = [
        RUNNER_KEY,
        HORSE_KEY,
        "race_day",
        "surface",
        "distance",
        "race_class",
        *CONDITIONS,
    ]
    runs = materialize(
        runs.selectExpr(*input_cols, "time_tenths / 10 AS actual_seconds"), "timed-runs"
    )
    train_df, _ = holdout.split(runs, holdout_from)
    seconds_per_metre = train_df.selectExpr(
        "sum(actual_seconds) / sum(CAST(distance AS DOUBLE))"
    ).first()[0]

    condition_features = _condition_features()
    runs = (
        runs.withColumn("baseline_seconds", col("distance") * lit(seconds_per_metre))
        .withColumns(
            {
                "pace": _clip_pace(expr("ln(actual_seconds / baseline_seconds)")),
                **condition_features,
            }
        )
        .transform(
            _with_predicted_pace, list(condition_features), "expected", holdout_from
        )
    )
    daily_aggs = {"surprise": expr("sum(pace - expected)"), "runs": count("*")}
    form = build_daily_history(
        runs, [HORSE_KEY], "race_day", daily_aggs, _prior_form_features
    )
    feature_cols = ["expected", "form", "last_form"]
    output_cols = [RUNNER_KEY, "actual_seconds", "baseline_seconds"]
    runs = (
        lookup(runs, form, [HORSE_KEY, "race_day"])
        .fillna(0, feature_cols)
        .select(*output_cols, "race_day", "pace", *feature_cols)
    )
    predictions = _with_predicted_pace(
        materialize(runs, "run-form"), feature_cols, "predicted", holdout_from
    )

    _, holdout_df = holdout.split(predictions, holdout_from)
    predicted_seconds = col("baseline_seconds") * exp(_clip_pace(col("predicted")))
    return holdout_df.select(*output_cols, predicted_seconds.alias("predicted_seconds"))
