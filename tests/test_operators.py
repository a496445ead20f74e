"""Tests for the generic operators: correctness against brute-force results and partition balance under key skew."""

import datetime as dt
import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from paddock.operators.bursts import daily_bursts, merge_bursts_across_midnight
from paddock.operators.components import connected_components, to_undirected_edges
from paddock.operators.distributions import value_distribution
from paddock.operators.history import asof_join
from paddock.operators.joins import broadcast_if_small, lookup
from paddock.operators.merge import (
    UniqueKeyError,
    deduplicate_by_key,
    require_unique_key,
    upsert,
)
from paddock.operators.sequences import (
    with_row_number,
    with_previous,
    with_running_minimum,
    with_running_total,
)
from paddock.session import materialize, create_small_df
from tests.made_up import at
from tests.plans import get_executed_plan


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return (key, time, value) rows with unique times, one hot key, and nullable keys and values."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None, 1, 2, 3, 5, 8]
    return [
        (rng.choice(keys), time, rng.choice(values))
        for time in rng.sample(range(3000), 600)
    ]


@pytest.fixture(scope="module")
def frame(spark, readings):
    return create_small_df(
        spark, readings, "key string, time bigint, value bigint"
    ).repartition(5)


def sequences(readings):
    sorted_rows = sorted(readings, key=lambda row: (row[0] or "", row[1]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.mark.parametrize("block_sizes", [[1], [40], [5000], [500, 20], [1000, 100, 10]])
@pytest.mark.parametrize(
    "hot_key_rows", [0, 200, 600], ids=["all hot", "one hot", "none hot"]
)
def test_with_previous_finds_previous_row_across_blocks_of_any_size(
    frame, readings, monkeypatch, block_sizes, hot_key_rows
):
    monkeypatch.setattr("paddock.operators.sequences.HOT_KEY_ROWS", hot_key_rows)
    blocks = [expr(f"time DIV {size}") for size in block_sizes]
    actual_df = with_previous(frame, ["key"], ["time"], blocks, ["time", "value"])
    consecutive_pairs = [
        pair for rows in sequences(readings) for pair in zip([None, *rows], rows)
    ]
    expected = {
        row[1]: previous and previous[1:] for previous, row in consecutive_pairs
    }
    assert actual_df.columns == [*frame.columns, "previous"]
    assert {
        row.time: row.previous and tuple(row.previous) for row in actual_df.collect()
    } == expected


@pytest.mark.parametrize("block_size", [1, 40, 5000])
def test_running_aggregates_carry_across_blocks(frame, readings, block_size):
    window_args = (["key"], ["time"], expr(f"time DIV {block_size}"))
    actual_df = with_running_total(frame, *window_args, "total", col("value"))
    actual_df = with_running_minimum(actual_df, *window_args, "least", col("value"))
    expected = {}
    for rows in sequences(readings):
        for row, prefix_values in zip(
            rows, accumulate([value] if value else [] for _, _, value in rows)
        ):
            expected[row[1]] = (sum(prefix_values), min(prefix_values, default=None))
    assert {row.time: (row.total, row.least) for row in actual_df.collect()} == expected


@pytest.mark.parametrize("key", ["hot", None])
def test_with_previous_distributes_hot_key_across_partitions(spark, settings, key):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = materialize(
        spark.range(100_000).withColumn("key", lit(key).cast("string")), "test"
    )
    assert (
        largest_task_share(
            with_previous(df, ["key"], ["id"], [expr("id DIV 200")], ["id"])
        )
        < 0.2
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event_excluding_same_day(frame, readings, forward):
    dated_df = frame.withColumn("day", expr("nullif(time DIV 50, 7)"))
    actual_df = asof_join(
        dated_df,
        dated_df.where("value > 2"),
        ["key"],
        "day",
        ["time", "value"],
        "match",
        forward,
    )

    def find_nearest_event(key, day):
        if key is None or day == 7:
            return None
        events = [
            (t, v)
            for k, t, v in readings
            if k == key and (v or 0) > 2 and t // 50 not in (7, day)
        ]
        if forward:
            return min(
                (event for event in events if event[0] // 50 > day), default=None
            )
        return max((event for event in events if event[0] // 50 < day), default=None)

    expected = sorted(
        (time, find_nearest_event(key, time // 50)) for key, time, _ in readings
    )
    assert (
        sorted(
            (row.time, row.match and tuple(row.match)) for row in actual_df.collect()
        )
        == expected
    )


def test_value_distribution_is_exact(frame, readings):
    actual = value_distribution(frame, ["key"], "value").collect()
    assert len(actual) == len({(key, value) for key, _, value in readings if value})
    for row in actual:
        values = [value for key, _, value in readings if key == row.key and value]
        smaller_count = sum(value < row.value for value in values)
        assert (row.equal, row.smaller, row.total) == (
            values.count(row.value),
            smaller_count,
            len(values),
        )
        assert row.median == statistics.median(values)


def test_median_of_even_sized_group_averages_middle_values(spark):
    df = create_small_df(
        spark, [("a", 1), ("a", 1), ("a", 4), ("a", 9)], "key string, value bigint"
    )
    assert {
        row.median for row in value_distribution(df, ["key"], "value").collect()
    } == {2.5}


def test_row_numbers_are_consecutive_across_partitions(frame, readings, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = {
        row.number: row.time
        for row in with_row_number(frame, "time", "number").collect()
    }
    assert actual == dict(enumerate(sorted(time for _, time, _ in readings)))
    assert with_row_number(frame.where("time < 0"), "time", "number").isEmpty()


def test_lookup_splits_skewed_key_when_joining_to_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 16).withColumn(
        "key", expr("if(id % 4 > 0, NULL, id)")
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert largest_task_share(joined_df) < 0.2
    assert joined_df.where("count = 150000").count() == 150_000


def test_broadcasts_only_when_row_count_is_within_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastExchange" in get_executed_plan(
        lookup(df, broadcast_if_small(lookup_df, 10), ["id"])
    )
    assert "BroadcastExchange" not in get_executed_plan(
        lookup(df, broadcast_if_small(lookup_df, 10, limit=9), ["id"])
    )


def test_deduplicate_by_key_applies_group_limit_before_shuffle(frame, readings):
    deduplicated_df = deduplicate_by_key(frame, ["key"], ["time"])
    assert {tuple(row) for row in deduplicated_df.collect()} == {
        rows[0] for rows in sequences(readings)
    }
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_upsert_replaces_whole_rows(spark):
    target_df = create_small_df(spark, [(1, "a"), (2, "b")], "id bigint, value string")
    updates_df = create_small_df(
        spark, [(None, 2), ("c", 3)], "value string, id bigint"
    )
    assert sorted(map(tuple, upsert(target_df, updates_df, ["id"]).collect())) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_require_unique_key_rejects_null_and_duplicate_keys(spark, keys):
    with pytest.raises(UniqueKeyError):
        require_unique_key(
            create_small_df(spark, [(key,) for key in keys], "key string"), "key"
        )


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    chain = [f"chain{number}" for number in random.Random(2).sample(range(150), 150)]
    spokes = [f"spoke{number}" for number in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    components_df = connected_components(
        to_undirected_edges(create_small_df(spark, edges, "a string, b string"))
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        sorted(chain),
        sorted(["hub", *spokes]),
        ["x", "y"],
    ]
    assert all(component in nodes for component, nodes in groups)


@pytest.mark.parametrize("quiet_seconds", [300, 7001])
def test_bursts_match_single_pass_sessionization(spark, quiet_seconds):
    rng = random.Random(3)
    max_gap = dt.timedelta(seconds=quiet_seconds)
    gaps = [
        0 * max_gap,
        max_gap / 3,
        max_gap,
        max_gap + dt.timedelta(microseconds=1),
        40 * max_gap,
    ]
    intervals = [*rng.choices(gaps, [3, 6, 6, 1, 1], k=800), *[max_gap] * 700]
    times = list(accumulate(intervals, initial=at("2024-01-01T23:58")))
    events = sorted(zip(times, rng.sample(range(len(times)), len(times))))
    expected = []
    for time, event_id in events:
        start_time, _, count, _ = (
            expected.pop()
            if expected and time - expected[-1][1] <= max_gap
            else (time, None, 0, None)
        )
        expected.append((start_time, time, count + 1, event_id))

    daily_df = daily_bursts(
        create_small_df(spark, events, "time timestamp, id bigint"),
        "time",
        "id",
        max_gap,
    )
    actual = merge_bursts_across_midnight(daily_df, "id", max_gap).toArrow().to_pylist()
    assert sorted(tuple(burst.values()) for burst in actual) == expected
