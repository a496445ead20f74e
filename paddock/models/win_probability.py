"""Predict each runner's win probability from the forecast odds, the main workout and the horse's form."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from paddock.analytics.form import compute_career_stats
from paddock.features import partner
from paddock.features.odds import FORECAST_ODDS_COL, FORECAST_RANK_COL, with_forecast
from paddock.features.runs import entries, race_window, with_result
from paddock.features.workout_grades import STANDARD_TIMES
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions.keys import HORSE_KEY, RACE_KEY, RUNNER_KEY
from paddock.functions.labels import Columns, decode, first_match, named
from paddock.functions.parsing import tenths
from paddock.models import holdout
from paddock.operators.joins import lookup
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.files import Folder, OwnedFolder

# Scores for the workout trend codes, ordered from strongly improving to declining.
TREND_SCORES = {"1": 2, "4": 1, "2": 0, "5": -1, "3": -2}

# Additive smoothing: career rates include this many pseudo-starts at the baseline rates.
PRIOR_STARTS = 4
ORDINARY_WIN_RATE = 0.075
ORDINARY_TOP3_RATE = 0.225

MIN_WEIGHT = 1e-9


def _clip(value: Column, limit: float) -> Column:
    """Clip to [-limit, limit] so that data entry errors cannot dominate the model. Nulls stay null."""
    return when(value.isNotNull(), greatest(least(value, lit(limit)), lit(-limit)))


def _entry_features() -> Columns:
    workout = Workout()
    standards = [
        (workout.at(*course), times) for course, times in STANDARD_TIMES.items()
    ]
    last_furlong_delta = first_match(
        (on_course, workout.seconds(1) - standard)
        for on_course, (standard, _, _) in standards
    )
    total_time_delta = first_match(
        (on_course, workout.seconds(mark) - standard)
        for on_course, (_, standard, mark) in standards
    )
    return {
        "log_odds": _clip(log(FORECAST_ODDS_COL), 7),
        "log_rank": _clip(log(FORECAST_RANK_COL), 4),
        "last_furlong_over_standard": _clip(last_furlong_delta, 2),
        "whole_run_over_standard": _clip(total_time_delta, 6),
        "trend": decode(workout.name("yajirushi"), TREND_SCORES),
        "ridden_by_jockey": workout.ridden_by_jockey().eqNullSafe(True).cast("int"),
        "beat_partner": col(partner.NOTE_COL)
        .contains(partner.FINISHED_AHEAD)
        .eqNullSafe(True)
        .cast("int"),
        "last_speed_index": _clip(tenths("speed_shisu1"), 200),
        "rated": _clip(tenths("rating"), 200),
    }


def _form_features() -> Columns:
    def smoothed_rate(count_col: str, prior_rate: float) -> Column:
        return (col(count_col) + PRIOR_STARTS * prior_rate) / (
            col("starts") + PRIOR_STARTS
        )

    return {
        "win_rate": smoothed_rate("wins", ORDINARY_WIN_RATE),
        "top3_rate": smoothed_rate("top3", ORDINARY_TOP3_RATE),
        "log_rest": log("days_since_run"),
    }


def build_runner_features(feeds: Feeds) -> DataFrame:
    """Return each dated entry with its `finish` and features that use only pre-race information.

    Runners compete only within their race, so the entry and form features are centred on the race mean.
    Missing values are imputed with that mean.
    """
    entry_features = _entry_features()
    form_features = _form_features()
    base_cols = [RUNNER_KEY, RACE_KEY, "race_day", "finish"]
    runners = (
        with_main_workout(entries(feeds).filter("race_day IS NOT NULL"))
        .transform(with_forecast, feeds)
        .transform(with_result, feeds)
        .select(*base_cols, HORSE_KEY, *named(entry_features))
        .transform(lookup, compute_career_stats(feeds), [HORSE_KEY, "race_day"])
        .withColumns(form_features)
    )
    centred_features = {
        f"edge_{name}": zeroifnull(col(name) - avg(name).over(race_window()))
        for name in (*entry_features, *form_features)
    }
    log_field_size = log(count("*").over(race_window()))
    return runners.select(
        *base_cols, *named(centred_features), log_field_size.alias("log_field_size")
    )


def fit_win_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the finishers in the output of `build_runner_features`."""
    feature_cols = [name for name in features.columns if name.startswith("edge_")] + [
        "log_field_size"
    ]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-5),
    ]
    train_df = features.filter("finish >= 1").withColumn(
        "label", expr("if(finish = 1, 1D, 0D)")
    )
    return holdout.fit_classifier(Pipeline(stages=stages), train_df)


def score_races(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `win_probability`, normalised to sum to 1 per race. `features` must contain complete races."""
    weight = greatest(holdout.positive_probability(), lit(MIN_WEIGHT))
    weighted_df = model.transform(features).select(
        *features.columns, weight.alias("weight")
    )
    return weighted_df.withColumn(
        "win_probability", col("weight") / F.sum("weight").over(race_window())
    ).drop("weight")


def _save_win_model(spark: SparkSession, model: PipelineModel, target_dir: str) -> None:
    """Save the model to a new folder, registering it as the next version only after the write succeeds."""
    folder = OwnedFolder(spark, f"{target_dir}/win_model", "")
    versions = _model_versions_folder(spark, target_dir)
    model.save(folder.path)
    versions.create(f"{len(versions.names()) + 1:08}", folder.name)


def _model_versions_folder(spark: SparkSession, target_dir: str) -> Folder:
    return Folder(spark, f"{target_dir}/win_model/_versions")


def load_win_model(spark: SparkSession, target_dir: str) -> PipelineModel:
    """Load the latest fully saved model version."""
    versions = _model_versions_folder(spark, target_dir)
    if not versions.names():
        raise FileNotFoundError(f"no win model in {target_dir}")
    return PipelineModel.load(
        f"{target_dir}/win_model/{versions.read(versions.names()[-1])}"
    )


def win_probability_model(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    holdout_from: dt.date = holdout.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on races before `holdout_from`, save the model, and score all entries on or after that date.

    Each run adds a version under `win_model` in the target folder. Use `load_win_model` and `score_races` to
    apply the latest version to new races.
    """
    train_df, holdout_df = holdout.split(
        materialize(build_runner_features(Feeds(spark, source)), "win-features"),
        holdout_from,
    )
    model = fit_win_model(train_df)
    _save_win_model(spark, model, target_dir or new_scratch_path(spark, "models"))
    return score_races(model, holdout_df).selectExpr(
        RUNNER_KEY, RACE_KEY, "win_probability", "finish <=> 1 AS won"
    )
