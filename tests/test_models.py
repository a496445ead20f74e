"""Tests for the models: which rows are scored, holdout performance, and absence of data leakage."""

import datetime as dt

import numpy as np
import pytest

from paddock.models.comment_signal import extract_char_ngrams, comment_signal_model
from paddock.models.finish_time import finish_time_model
from paddock.models.win_probability import (
    load_win_model,
    build_runner_features,
    score_races,
    win_probability_model,
)
from paddock.models.workout_clusters import LAP_COLUMNS, workout_profile_clusters
from paddock.session import create_small_df
from paddock.sources.feeds import Feeds
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import entry, result, runner_key, workout

CENTROID_COLUMNS = ["centre4", "centre3", "centre2", "centre1"]

# Each case is (model, prediction column, reference SQL query for the remaining columns).
PREDICTORS = [
    (win_probability_model, "win_probability", "scored_entries"),
    (finish_time_model, "predicted_seconds", "baseline_finish_times"),
    (comment_signal_model, "score", "scored_memos"),
]


def test_win_probabilities_beat_uniform_baseline_and_saved_model_reproduces_them(
    spark, data_dirs, tmp_path
):
    scored = win_probability_model(spark, data_dirs["sf0.1"], str(tmp_path)).toArrow()
    pdf = scored.to_pandas()
    probabilities_by_race = pdf.groupby("race_code").win_probability
    assert pdf.win_probability.between(0, 1, inclusive="right").all()
    assert np.allclose(probabilities_by_race.sum(), 1)
    assert (
        -np.log(pdf.win_probability[pdf.won]).mean()
        <= 0.92 * np.log(probabilities_by_race.transform("size")[pdf.won]).mean()
    )

    holdout_df = build_runner_features(Feeds(spark, data_dirs["sf0.1"])).where(
        "year(race_day) >= 2024"
    )
    rescored_df = score_races(load_win_model(spark, str(tmp_path)), holdout_df)
    columns = ["race_code_uma", "win_probability"]
    assert_same_rows(rescored_df.select(*columns).toArrow(), scored.select(columns))


def test_finish_time_model_beats_overall_pace_baseline(spark, data_dirs):
    pdf = finish_time_model(spark, data_dirs["sf0.1"]).toPandas()
    mae = (
        pdf[["predicted_seconds", "baseline_seconds"]]
        .sub(pdf.actual_seconds, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_seconds <= 0.7 * mae.baseline_seconds


def test_comment_signal_model_meets_minimum_auc(spark, data_dirs):
    pdf = comment_signal_model(spark, data_dirs["sf0.1"]).toPandas()
    num_positives = pdf.top3.sum()
    num_negatives = (~pdf.top3).sum()
    mann_whitney_u = (
        pdf.score.rank()[pdf.top3].sum() - num_positives * (num_positives + 1) / 2
    )
    assert pdf.score.between(0, 1).all()
    assert mann_whitney_u / (num_positives * num_negatives) >= 0.57


def test_char_ngrams_cover_entire_text(spark):
    memos_df = create_small_df(
        spark, [("あ\n🐎い",), ("あ" * 9000 + "末尾",)], "memo string"
    )
    short_text_ngrams, long_text_ngrams = (
        row[0] for row in memos_df.select(extract_char_ngrams("memo")).collect()
    )
    assert {"あ\n", "\n🐎", "🐎い", "あ\n🐎", "\n🐎い"} <= set(short_text_ngrams)
    assert "あ末尾" in long_text_ngrams


@pytest.mark.parametrize("model, predicted, statement", PREDICTORS)
def test_same_day_results_do_not_leak_into_predictions(
    spark, tmp_path, model, predicted, statement
):
    tables = made_up.generate_messy_tables(seed=3)
    source = made_up.write_feeds(tmp_path / "before", **tables)
    for row in tables["runner_results"]:
        if row["race_code_uma"].startswith(made_up.DAYS[-1]):
            row["kakutei_chakujun"] = {"01": "05", "05": "01"}.get(
                row["kakutei_chakujun"], row["kakutei_chakujun"]
            )
            row["soha_time"] = {"1345": "1599", "1599": "1345"}.get(
                row["soha_time"], row["soha_time"]
            )
    before_df = model(spark, source)
    after_df = model(spark, made_up.write_feeds(tmp_path / "after", **tables))

    assert_matches_sql(before_df.drop(predicted), source, f"models/{statement}")
    predictions = before_df.select("race_code_uma", predicted).toArrow()
    assert np.isfinite(predictions[predicted].to_numpy()).all()
    assert_same_rows(after_df.select("race_code_uma", predicted).toArrow(), predictions)


def test_finish_time_model_raises_on_empty_training_set(spark, messy_dir):
    with pytest.raises(ValueError, match="no results before"):
        finish_time_model(spark, messy_dir, holdout_from=dt.date(2000, 1, 1))


@pytest.mark.parametrize(
    "past_finish, score", [("09", 1 / 3), ("01", 2 / 3), (None, 1 / 2)]
)
def test_classifiers_return_constant_score_when_training_set_lacks_a_class(
    spark, feeds_in, tmp_path, past_finish, score
):
    keys = [runner_key(day=day) for day in ("20230107", "20230114", "20240106")]
    source = feeds_in(
        race_entries=[
            *(entry(key, ketto_toroku_bango="A") for key in keys),
            entry(runner_key(2, "20240106")),
        ],
        runner_results=[result(keys[1], past_finish), result(keys[2], "01")],
        runner_comments=[
            {"race_code_uma": key, "comment_next": "次走注意"} for key in keys
        ],
    )
    assert [row.score for row in comment_signal_model(spark, source).collect()] == [
        score
    ]
    assert [
        row.win_probability
        for row in win_probability_model(spark, source, str(tmp_path)).collect()
    ] == [0.5, 0.5]


def test_retraining_saves_new_model_version(spark, messy_dir, tmp_path):
    win_probability_model(
        spark, messy_dir, str(tmp_path), holdout_from=dt.date(2000, 1, 1)
    )
    assert not hasattr(load_win_model(spark, str(tmp_path)).stages[-1], "coefficients")
    win_probability_model(spark, messy_dir, str(tmp_path))
    assert (
        load_win_model(spark, str(tmp_path)).stages[-1].coefficients.numNonzeros() > 0
    )


def test_clusters_are_ordered_use_nearest_centroid_and_explain_half_of_variance(
    spark, data_dirs
):
    clustered_df = workout_profile_clusters(spark, data_dirs["sf0.01"])
    assert_matches_sql(
        clustered_df.select("race_code_uma", *LAP_COLUMNS),
        data_dirs["sf0.01"],
        "models/hill_laps",
    )
    pdf = clustered_df.toPandas()
    laps = pdf[LAP_COLUMNS].to_numpy()
    centroids = pdf.groupby("cluster_id")[CENTROID_COLUMNS].first()
    squared_distances = ((laps[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(6))
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert np.allclose(
        squared_distances[np.arange(len(pdf)), pdf.cluster_id],
        squared_distances.min(axis=1),
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((laps - laps.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [0, 1, 6, 7])
def test_cluster_count_is_capped_by_distinct_workout_count(spark, feeds_in, distinct):
    times = [
        {5: f"{52 + number}.0", 4: "39.0", 3: "25.0", 1: "12.0"}
        for number in range(distinct)
    ] * 2
    times.append({5: "70.0", 4: "39.0", 3: "25.0", 1: "計不"})
    source = feeds_in(
        race_entries=[
            entry(runner_key(n), workout("栗東", "坂", splits))
            for n, splits in enumerate(times)
        ]
    )
    cluster_ids = [
        row.cluster_id for row in workout_profile_clusters(spark, source).collect()
    ]
    assert len(cluster_ids) == 2 * distinct and set(cluster_ids) == set(
        range(min(distinct, 6))
    )
