"""Tests that compare approximate aggregations with exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from paddock.analytics.estimates import (
    QUANTILES,
    approx_distinct_horses,
    approx_workout_standards,
)
from paddock.sources.tables import Table
from paddock.sql import load_sql
from tests.comparison import run_sql


@pytest.fixture(params=["messy", "sf0.1"])
def data_dir(request, messy_dir, data_dirs) -> str:
    return data_dirs.get(request.param, messy_dir)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    groups = run_sql(
        data_dir, load_sql("analytics/workout_times_by_course")
    ).to_pylist()
    exact = {
        (group["basho"], group["course"], group["split_name"]): group["times"]
        for group in groups
    }
    estimates = approx_workout_standards(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        times = exact[row[:3]]
        assert row.n == len(times) and row.p10 <= row.p50 <= row.p90
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(times, row[name])
            upper_rank = bisect_right(times, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * row.n + 1
                and upper_rank >= (quantile - 0.01) * row.n - 1
            )


def test_approx_distinct_horses_is_within_tolerance_at_every_grouping_level(
    spark, data_dir, tmp_path
):
    groups = run_sql(data_dir, load_sql("analytics/distinct_horses")).to_pylist()
    exact = {(group["chokyoshi_code"], group["year"]): group for group in groups}
    estimates = approx_distinct_horses(spark, data_dir, str(tmp_path)).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.entries == exact[row[:2]]["entries"]
        assert row.horses == pytest.approx(exact[row[:2]]["horses"], rel=0.05, abs=1)
    assert Table(spark, f"{tmp_path}/horse_sketches").read().count() == sum(
        None not in key for key in exact
    )
