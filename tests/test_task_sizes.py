"""Jobs that hold several sorted copies of their rows per task must scale their partition count with input size."""

import re

import pytest
from pyspark.sql import DataFrame

from paddock.jobs import discover_jobs
from paddock.sources.feeds import Feeds
from tests.comparison import assert_matches_sql
from tests.plans import get_executed_plan


@pytest.fixture
def tasks(spark, messy_dir, monkeypatch) -> int:
    """Lower ROWS_PER_TASK so race entries need more tasks than there are cores; return the minimum task count."""
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    entry_count = Feeds(spark, messy_dir)["race_entries"].count()
    monkeypatch.setattr(
        "paddock.operators.joins.ROWS_PER_TASK", entry_count // min_tasks, raising=False
    )
    return min_tasks


def get_repartition_keys(df: DataFrame, min_partitions: int) -> set[str]:
    """Return the keys of shuffles with a fixed partition count (not coalesced by AQE) of at least `min_partitions`."""
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(df),
    )
    return {
        key for key, num_partitions in shuffles if int(num_partitions) >= min_partitions
    }


def test_horse_form_to_date_scales_partitions_with_input(spark, messy_dir, tasks):
    result_df = discover_jobs()["horse_form_to_date"](spark, messy_dir)
    assert get_repartition_keys(result_df, tasks) == {
        "race_code_uma",
        "ketto_toroku_bango",
    }
    assert_matches_sql(result_df, messy_dir, "analytics/horse_form_to_date")


def test_jockey_leaderboard_scales_partitions_with_input(spark, messy_dir, tasks):
    result_df = discover_jobs()["jockey_leaderboard"](spark, messy_dir)
    assert get_repartition_keys(result_df, tasks) == {"race_code_uma"}
    assert_matches_sql(result_df, messy_dir, "analytics/jockey_leaderboard")


def test_course_record_progression_scales_join_partitions_with_input(
    spark, messy_dir, tasks
):
    result_df = discover_jobs()["course_record_progression"](spark, messy_dir)
    assert get_repartition_keys(result_df, tasks) == {"race_code_uma", "race_code"}
    assert_matches_sql(result_df, messy_dir, "analytics/course_record_progression")
