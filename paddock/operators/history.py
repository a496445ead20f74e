"""Point-in-time features and as-of joins at daily granularity.

Events are first aggregated to one row per key and day. Window size is therefore bounded by the number of
days, however many events a key has, and no row is ever joined to its key's full history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, struct

from paddock.functions.labels import Columns, named
from paddock.operators.joins import in_bounded_tasks, lookup, disable_broadcast
from paddock.operators.merge import union_by_name


def preceding_days_window(window: WindowSpec) -> WindowSpec:
    """Restrict a window with one row per day to the days strictly before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def build_daily_history(
    events: DataFrame,
    keys: Sequence[str],
    day_col: str,
    daily_aggs: Columns,
    window_exprs_fn: Callable[[WindowSpec], Columns],
    event_count: int = 0,
) -> DataFrame:
    """Aggregate `events` to one row per key and day for use with `lookup`, dropping null keys and days.

    `daily_aggs` aggregates the events of each key and day. `window_exprs_fn` takes the window over a key's days
    and derives the output columns from those aggregates. Pass `event_count`, if known, to bound the rows per task.
    """
    daily_df = (
        events.dropna(subset=[*keys, day_col])
        .groupBy(*keys, day_col)
        .agg(*named(daily_aggs))
    )
    daily_df = in_bounded_tasks(daily_df, event_count, *keys)
    return disable_broadcast(
        daily_df.select(
            *keys,
            day_col,
            *named(window_exprs_fn(Window.partitionBy(*keys).orderBy(day_col)))
        )
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_cols: Sequence[str],
    output_col: str,
    forward: bool = False,
    asked: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, a struct of the `value_cols` from the key's latest event on a strictly earlier day.

    With `forward`, use the first event on a strictly later day instead. Same-day events are ordered by
    `value_cols`. The struct is null if no event matches or if the key or day is null. To avoid a second scan
    of `df`, pass a cheaper source of its keys and days as `asked`.
    """
    nearest_agg, day_order = (
        (F.min, desc(day_col)) if forward else (F.max, asc(day_col))
    )
    asked = df if asked is None else asked
    timeline = union_by_name(
        [
            events.select(*keys, day_col, struct(*value_cols).alias(output_col)),
            asked.select(*keys, day_col),
        ]
    )
    matches = build_daily_history(
        timeline,
        keys,
        day_col,
        {output_col: nearest_agg(output_col)},
        lambda window: {
            output_col: last(output_col, ignorenulls=True).over(
                preceding_days_window(window.orderBy(day_order))
            )
        },
    )
    return lookup(df, matches.filter(col(output_col).isNotNull()), [*keys, day_col])
