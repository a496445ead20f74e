"""Tests for the measures that limit memory and disk usage on large feeds, run on small feeds."""

import datetime as dt
import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from paddock.analytics.rivals import collect_race_fields
from paddock.plans.marts import WORKOUTS, Build
from paddock.refresh.workouts import apply_entry_updates
from paddock.session import create_small_df
from paddock.sources.feeds import Feeds
from paddock.sources.tables import Table
from tests.made_up import card, entry, result, write_feeds
from tests.plans import get_executed_plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df, "formatted"))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_shuffled_columns(*plans: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", "\n".join(plans)))
        )
    )


def create_dated_df(spark, days: range, value: str) -> DataFrame:
    rows = [(day, dt.date(2024, 1, day), value) for day in days]
    return create_small_df(spark, rows, "id bigint, date date, value string")


@pytest.fixture
def dated_table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), day=col("date"))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_completed_write_cleans_up_shuffle_files(spark, dated_table):
    existing_files = list_shuffle_files(spark)
    dated_table.replace(create_dated_df(spark, range(1, 5), "old"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files


def test_interrupted_batched_write_is_not_committed_and_can_be_cleaned_up(
    spark, dated_table
):
    def generate_failing_batches():
        yield create_dated_df(spark, range(1, 3), "new")
        raise InterruptedError

    dated_table.replace(create_dated_df(spark, range(1, 5), "old"))
    with pytest.raises(InterruptedError):
        dated_table.replace_in_parts(generate_failing_batches())
    assert len(dated_table.unused_folders()) == 1
    dated_table.remove_unused()
    assert dated_table.unused_folders() == []
    assert [row.value for row in dated_table.read().collect()] == ["old"] * 4


@pytest.mark.parametrize("limit", [2, 0])
def test_swap_shuffles_stored_rows_only_when_daily_keys_exceed_broadcast_limit(
    spark, dated_table, written_plans, limit
):
    dated_table.replace(create_dated_df(spark, range(1, 5), "old"))
    keys_df = dated_table.with_day(create_dated_df(spark, range(2, 6), "")).select(
        "id", "day"
    )
    written_plans.clear()
    affected_days = dated_table.swap(
        keys_df, create_dated_df(spark, range(3, 6), "new"), broadcast_limit=limit
    )
    assert affected_days == ["20240102", "20240103", "20240104", "20240105"]
    assert {"SortMergeJoin" in plan for plan in written_plans[:2]} == {limit == 0}
    assert sorted(dated_table.read().select("id", "value").collect()) == [
        (1, "old"),
        *((n, "new") for n in (3, 4, 5)),
    ]


def test_pending_entry_updates_are_materialized_once(spark, messy_dir, written_plans):
    build = Build.of(spark, messy_dir)
    build.table(WORKOUTS).create_if_absent()
    apply_entry_updates(build)
    [workouts_plan] = [
        plan
        for plan in written_plans
        if "chokyo_ashiiro_label#" in plan and "chokyo1_ashiiro#" in plan
    ]
    assert (
        "pending-entries" in workouts_plan
        and "race_uma_chokyo_entry_updates" not in workouts_plan
    )


def test_collect_race_fields_scales_partitions_with_runner_count(
    spark, messy_dir, monkeypatch
):
    feeds = Feeds(spark, messy_dir)
    monkeypatch.setattr(
        "paddock.analytics.rivals.RUNNERS_PER_TASK",
        feeds["runner_results"].count() // 40,
    )
    assert collect_race_fields(feeds).rdd.getNumPartitions() >= 40
