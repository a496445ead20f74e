"""Tests for physical plans, with automatic broadcast joins disabled to simulate large feeds."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_set

from paddock.jobs import discover_jobs
from paddock.sources.feeds import Feeds
from tests.plans import get_executed_plan

JOBS = discover_jobs()
QUERIES = [
    name
    for name, job in JOBS.items()
    if re.search("features|analytics|quality|views", job.__module__)
]


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning column of each hash-partitioned shuffle."""
    return re.findall(r"Exchange hashpartitioning\((?:coalesce\()?(\w+)#", plan)


# These jobs explicitly broadcast a table after checking its size.
SIZE_CHECKED_BROADCAST_JOBS = {"finisher_view", "mine_betting_angles"}


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_join_python_udf_or_unchecked_broadcast(
    spark, messy_dir, monkeypatch, name
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plan = "\n".join([get_executed_plan(JOBS[name](spark, messy_dir)), *write_plans])
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert ("BroadcastExchange" in plan) == (name in SIZE_CHECKED_BROADCAST_JOBS)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["selected_workout", "wide_workout_slots", "workout_view"]
)
def test_map_only_jobs_scan_once_without_shuffle(spark, messy_dir, name):
    plan = get_executed_plan(JOBS[name](spark, messy_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_tip_mark_windows_share_one_shuffle(spark, messy_dir):
    assert get_shuffle_keys(
        get_executed_plan(JOBS["workout_cohort_ranks"](spark, messy_dir))
    ) == ["race_code"]
    assert sorted(
        get_shuffle_keys(get_executed_plan(JOBS["tip_marks"](spark, messy_dir)))
    ) == ["race_code", *["race_code_uma"] * 2]


def test_on_days_pushes_down_key_range_predicate(spark, messy_dir):
    entries_df = Feeds(spark, messy_dir).on_days(
        ["20210101", "20210109"], "race_entries"
    )["race_entries"]
    assert (
        "GreaterThanOrEqual(race_code_uma,20210101), LessThan(race_code_uma,20210110)"
        in get_executed_plan(entries_df)
    )
    assert sorted(entries_df.agg(collect_set("kaisai_nengappi")).first()[0]) == [
        "20210101",
        "20210109",
    ]
