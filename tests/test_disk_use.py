"""Tests for the measures that limit disk usage in large builds, run on small feeds."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from paddock.plans.marts import Build
from paddock.plans.races import write_races
from paddock.sources.tables import Table
from tests.made_up import card, entry, race_key, update


@pytest.fixture
def scratch(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(
        "paddock.session._scratch_root", lambda spark: str(tmp_path / "scratch")
    )
    return tmp_path / "scratch"


def test_day_partitions_use_zstd_compression(spark, feeds_in, tmp_path):
    write_races(
        Build.of(
            spark, feeds_in(race_cards=[card(race_key())]), str(tmp_path / "marts")
        )
    )
    [parquet_file] = tmp_path.glob("marts/race/*/day=*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
