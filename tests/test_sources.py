"""Tests for feeds, versioned tables, CSV files and the shared scratch directory."""

import csv
import datetime as dt
import io
import random
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from paddock.session import (
    default_settings,
    delete_materialized,
    materialize,
    scratch_scope,
    create_small_df,
    new_scratch_path,
)
from paddock.sources.feeds import Environment, Feeds
from paddock.sources.files import Folder
from paddock.sources.schemas import SCHEMAS
from paddock.sources.tables import SchemaError, Table
from tests.made_up import at, card, race_key, update, write_feeds

TABLE_SCHEMA = "id bigint, held date"
JAN_6 = dt.date(2024, 1, 6)
JAN_7 = dt.date(2024, 1, 7)


def read_ids(table: Table, days=None) -> list[int]:
    return sorted(row.id for row in table.read(days).collect())


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "a table"),
        StructType.fromDDL(TABLE_SCHEMA),
        col("held"),
        "説明",
    )
    table.replace(
        create_small_df(spark, [(1, JAN_6), (2, JAN_7), (3, None)], TABLE_SCHEMA)
    )
    return table


def test_sample_feeds_match_declared_schemas(spark, data_dirs):
    for name, schema in SCHEMAS.items():
        assert (
            spark.read.parquet(f"{data_dirs['sf0.001']}/{name}.parquet").schema
            == schema
        )


def test_feeds_ignore_extra_columns_cast_numbers_and_reject_missing_columns(
    spark, tmp_path
):
    odds = {
        "extra": [1],
        "yosou_tan_odds": [3.5],
        "yosou_tan_ninki": [2],
        "race_uma_code": ["k"],
    }
    pq.write_table(pa.table(odds), tmp_path / "forecast_odds.parquet")
    pq.write_table(
        pa.table({"race_uma_code": ["k"], "tansho_odds": ["1"]}),
        tmp_path / "live_odds.parquet",
    )
    feeds = Feeds(spark, str(tmp_path))
    assert tuple(feeds["forecast_odds"].first()) == ("k", "2", "3.5")
    with pytest.raises(
        SchemaError, match="live_odds lacks .* tansho_ninkijun, happyo_tsukihi_jifun"
    ):
        feeds.stream("live_odds")


def test_environment_reads_odds_from_shared_directory(spark, tmp_path):
    shared_dir = write_feeds(
        tmp_path / "shared", forecast_odds=[{"race_uma_code": "k"}]
    )
    staging_dir = write_feeds(tmp_path / "staging", race_cards=[card(race_key())])
    feeds = Feeds(spark, Environment(staging_dir, odds_dir=shared_dir))
    assert (feeds["race_cards"].count(), feeds["forecast_odds"].count()) == (1, 1)


def test_merge_picks_latest_update_by_issue_time_then_id_without_mutating_feeds(
    spark, feeds_in
):
    key = race_key()
    updates = [
        update(9, "2024-07-01T00:00", card(key, kyori="1000")),
        update(1, "2024-07-02T00:00", card(key, kyori="1200")),
        update(2, "2024-07-02T00:00", card(key, kyori=None)),
    ]
    feeds = Feeds(
        spark, feeds_in(race_cards=[card(key, kyori="1600")], card_updates=updates * 2)
    )
    assert [
        row.kyori for row in feeds.merged("card_updates")["race_cards"].collect()
    ] == [None]
    assert feeds["race_cards"].first().kyori == "1600"


def test_table_reads_all_or_selected_partitions(spark, table):
    reader = Table(spark, table.path)
    assert reader.days() == ["20240106", "20240107", "none"]
    assert (
        read_ids(reader),
        read_ids(reader, ["none", "20240107"]),
        read_ids(reader, []),
    ) == ([1, 2, 3], [2, 3], [])
    assert reader.current().description == "説明"


def test_replace_days_clears_partitions_without_new_rows_and_preserves_other_files(
    spark, table
):
    untouched_files = table.read(["20240106"]).inputFiles()
    snapshot_df = table.read()
    table.replace_days(
        create_small_df(spark, [(4, JAN_7)], TABLE_SCHEMA), ["20240107", "none"]
    )
    table.append(create_small_df(spark, [(5, JAN_7)], TABLE_SCHEMA))
    assert read_ids(table) == [1, 4, 5]
    assert table.read(["20240106"]).inputFiles() == untouched_files
    assert sorted(row.id for row in snapshot_df.collect()) == [1, 2, 3]


def test_appends_are_compacted_and_readers_see_latest_version(spark, table):
    for row_id in range(4, 10):
        table.append(
            create_small_df(spark, [(row_id, JAN_7)], TABLE_SCHEMA), folders_per_day=3
        )
        assert read_ids(Table(spark, table.path)) == list(range(1, row_id + 1))
        assert len(table.read(["20240107"]).inputFiles()) <= 3


def test_failed_write_preserves_last_committed_version(spark, table):
    failing_expr = when(col("id") < 3, col("id")).otherwise(raise_error("broken row"))
    with pytest.raises(PySparkException, match="broken row"):
        table.replace(table.read().withColumn("id", failing_expr), grouped=True)
    assert read_ids(table) == [1, 2, 3]
    table.replace(table.read().filter("id = 2"))
    assert read_ids(table) == [2]
    assert len(table.unused_folders()) == 2


def test_remove_unused_deletes_only_partitions_replaced_by_this_process(spark, table):
    other_run_dir = Path(table.path, "00000000-another-run")
    other_run_dir.mkdir()
    table.upsert(create_small_df(spark, [(4, JAN_7)], TABLE_SCHEMA), "id")
    assert [Path(folder).name for folder in table.unused_folders()] == [
        other_run_dir.name,
        "day=20240107",
    ]
    table.remove_unused()
    assert table.unused_folders() == [str(other_run_dir)] and read_ids(table) == [
        1,
        2,
        3,
        4,
    ]


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert (
        Table(spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA)).read().collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_folder_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("version", "first")
    with pytest.raises(FileExistsError):
        folder.create("version", "second")
    assert (folder.names(), folder.read("version")) == (["version"], "first")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(
    spark, monkeypatch, tmp_path
):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert new_scratch_path(spark, "test").startswith(str(tmp_path))


def test_cleanup_deletes_only_scratch_files(spark, table):
    def input_files_exist(df) -> bool:
        return all(Folder(spark, unquote(file)).exists() for file in df.inputFiles())

    unscoped_df = materialize(spark.range(1), "test")
    table_df = table.read()
    with scratch_scope():
        scoped_df = materialize(unscoped_df, "test")
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)
    delete_materialized(unscoped_df, table_df)
    assert input_files_exist(table_df) and not input_files_exist(unscoped_df)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "99", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
