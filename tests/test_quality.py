"""Tests for the feed data quality checks and the quarantine and violation count tables they write."""

import re

from paddock.quality.readability import unreadable_feed_values
from paddock.quality.validation import validate_source_feeds
from paddock.sources.schemas import FEEDS, SCHEMAS
from paddock.sources.tables import Table
from tests.made_up import card, entry, race_key, result, runner_key, workout


def test_invalid_rows_are_counted_and_quarantined_with_all_columns(
    spark, feeds_in, tmp_path
):
    orphan_row = {
        "race_uma_code": runner_key(9),
        "yosou_tan_ninki": "1",
        "yosou_tan_odds": "3.5",
    }
    source = feeds_in(
        race_cards=[card(race_key())],
        race_entries=[entry(runner_key(), bamei="アルファ")],
        forecast_odds=[orphan_row, orphan_row, {**orphan_row, "yosou_tan_odds": "---"}],
    )
    validate_source_feeds(spark, source, str(tmp_path))
    assert sorted(Table(spark, f"{tmp_path}/violation_counts").read().collect()) == [
        ("forecast_odds", "malformed_number", 1),
        ("forecast_odds", "no_entry", 3),
        ("forecast_odds", "repeated_key", 3),
        ("race_entries", "no_horse", 1),
    ]
    quarantined_df = Table(spark, f"{tmp_path}/quarantine/race_entries").read()
    assert quarantined_df.columns == [*SCHEMAS["race_entries"].names, "rule"]
    assert quarantined_df.select("bamei", "rule").collect() == [
        ("アルファ", "no_horse")
    ]


def test_unparseable_values_are_reported_in_every_non_free_text_column(spark, feeds_in):
    free_text_patterns = """race_code.* race_uma_code ketto.* comment.* .*mei(_.*)? .*tanpyo .*_detail jpn_flag kyuyo_riyu
        kishu_code .*chokyoshi_code chokyo_awase chokyo._(kijosha|basho|course|babajotai|reigai)
        kaisai_kaiji kaisai_nichiji""".split()
    string_columns = {
        feed: [
            field.name
            for field in SCHEMAS[feed]
            if field.dataType.typeName() == "string"
        ]
        for feed in FEEDS
    }
    source = feeds_in(
        **{
            feed: [dict.fromkeys(names, "不可")]
            for feed, names in string_columns.items()
        }
    )
    expected = [
        (feed, name)
        for feed in FEEDS
        for name in string_columns[feed]
        if not re.fullmatch("|".join(free_text_patterns), name)
    ]
    assert sorted(
        row[:2] for row in unreadable_feed_values(spark, source).collect()
    ) == sorted(expected)


def test_checks_use_same_parsing_rules_as_marts(spark, feeds_in):
    slots = [
        workout("栗東", "坂", {6: "2回"}),
        workout("栗東", "CW", {6: "83.0F"}),
        workout("プール", None, {6: "回"}),
    ]
    source = feeds_in(
        race_cards=[card(race_key(), hasso_jikoku="9:50", kyori=" ")],
        race_entries=[
            entry(
                runner_key(), *slots, data_sakusei_ymd="00000000", chokyo_awase_flag="0"
            )
        ],
        runner_results=[
            result(runner_key(1), "1", soha_time="589"),
            result(runner_key(2), "", soha_time="0589"),
        ],
    )
    assert dict(
        row[1:3] for row in unreadable_feed_values(spark, source).collect()
    ) == {
        "chokyo2_6f": "83.0F",
        "chokyo3_6f": "回",
        "data_sakusei_ymd": "00000000",
        "chokyo_awase_flag": "0",
        "soha_time": "589",
    }
