"""Tests that each incremental refresh matches a full rebuild and is idempotent."""

import pytest
from paddock.refresh.scorecard import refresh_scorecard
from paddock.refresh.stored_feed import upsert_entry_updates
from paddock.sources.feeds import Feeds
from paddock.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.made_up import (
    card,
    entry,
    race_key,
    result,
    runner_key,
    update,
    workout,
    write_feeds,
)


def assert_table_matches(table: Table, expected_df) -> None:
    assert_same_rows(
        table.read().select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_upsert_entry_updates_is_idempotent_and_matches_full_merge(
    spark, messy_dir, tmp_path
):
    table = Table(spark, f"{tmp_path}/race_entries")
    upsert_entry_updates(spark, messy_dir, str(tmp_path))
    first_snapshot = table.current()
    upsert_entry_updates(spark, messy_dir, str(tmp_path))
    assert table.current() == first_snapshot
    assert_table_matches(
        table, Feeds(spark, messy_dir).merged("entry_updates")["race_entries"]
    )


def test_scorecard_inserts_and_deletes_groups_with_null_keys(spark, feeds_in):
    disqualified_key = runner_key(1, "20220108")
    late_result_key = runner_key(2, "20220108")
    source = feeds_in(
        race_cards=[card(race_key("20220108"))],
        race_entries=[
            entry(key, {"flag": "1", "kijosha": key[-1]}, chokyoshimei="高橋")
            for key in (disqualified_key, late_result_key)
        ],
        runner_results=[result(disqualified_key, "01")],
        result_updates=[
            update(1, "2024-07-01T00:00", result(disqualified_key, "00")),
            update(2, "2024-07-01T00:00", result(late_result_key, "01")),
        ],
    )
    assert [
        tuple(row)
        for row in refresh_scorecard(spark, source).orderBy("chokyo_kijosha").collect()
    ] == [
        (None, "1", None, "deleted", 1, 0, 0, 0, 0, 0),
        (None, "2", None, "inserted", 0, 1, 0, 0, 0, 1),
    ]


def test_second_correction_retracts_first(spark, tmp_path):
    key = runner_key(day="20220108")
    feeds = {
        "race_cards": [card(key[:16])],
        "race_entries": [
            entry(key, {"flag": "1", "kijosha": "助手"}, chokyoshimei="高橋")
        ],
        "runner_results": [result(key, "01")],
    }
    for finish_position, expected_counts in [
        (2, (0, 1, 0, 0, 1)),
        (3, (0, 0, 1, 0, 1)),
    ]:
        updates = [
            update(
                finish_position, "2024-07-01T00:00", result(key, str(finish_position))
            )
        ]
        source = write_feeds(
            tmp_path / str(finish_position), **feeds, result_updates=updates
        )
        assert (
            refresh_scorecard(spark, source, str(tmp_path)).first()[5:]
            == expected_counts
        )
