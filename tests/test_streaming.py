"""Streaming output must match the batch result regardless of micro-batching, duplicates, restarts and failures."""

import datetime as dt
import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paddock.jobs import discover_jobs
from paddock.sources.tables import Table
from paddock.streaming import odds
from tests import made_up
from tests.made_up import at, make_load_event, runner_key

JOBS = discover_jobs()

# (streaming job, source table, reference SQL query, table that each micro-batch commits first)
STREAMS = [
    ("stream_change_events", "job_log", "change_events", "change_events"),
    ("stream_refresh_bursts", "job_log", "refresh_bursts", "burst_events"),
    ("stream_latest_odds", "live_odds", "latest_odds", "latest_odds"),
    ("stream_odds_windows", "live_odds", "odds_windows", "quotes"),
    ("stream_odds_plunges", "live_odds", "odds_plunges", "odds_plunges"),
    ("stream_result_upsert", "result_updates", "current_results", "runner_results"),
    (
        "stream_trainer_standings",
        "result_updates",
        "trainer_standings",
        "trainer_standings",
    ),
    (
        "stream_trainer_standings",
        "result_updates",
        "trainer_standings",
        "corrected_finishes",
    ),
]


def inject_crash_after_commit(monkeypatch, table_name: str) -> None:
    original_commit = Table._commit

    def commit_and_crash(table, version):
        original_commit(table, version)
        if table.path.endswith(f"/{table_name}"):
            raise OSError("the process died")

    monkeypatch.setattr(Table, "_commit", commit_and_crash)


def test_latest_odds_accepts_numeric_columns(spark, tmp_path):
    numeric_odds = {
        "race_uma_code": [runner_key()],
        "tansho_ninkijun": [2],
        "tansho_odds": [3.5],
    }
    numeric_odds["happyo_tsukihi_jifun"] = [at("2024-01-07T00:00")]
    pq.write_table(pa.table(numeric_odds), tmp_path / "live_odds.parquet")
    assert odds.stream_latest_odds(spark, str(tmp_path)).select(
        "odds", "popularity"
    ).collect() == [(3.5, 2)]


def test_late_event_merges_two_bursts_across_month_boundary(spark, feeds_in, tmp_path):
    event_times = [
        at("2024-01-31T23:56") + dt.timedelta(seconds=300 * step) for step in range(3)
    ]
    source = feeds_in(
        job_log=[make_load_event(1, event_times[0]), make_load_event(2, event_times[2])]
    )
    run_stream = partial(JOBS["stream_refresh_bursts"], spark, source, str(tmp_path))
    assert run_stream().count() == 2
    made_up.append_file(source, "job_log", [make_load_event(3, event_times[1])])
    assert [tuple(row.values()) for row in run_stream().toArrow().to_pylist()] == [
        (event_times[0], event_times[2], 3, 2)
    ]
