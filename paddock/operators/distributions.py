"""Exact ranks and medians for groups of any size, computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, including any `extra_aggs`.

    `equal`, `smaller` and `total` count the group's rows at the value, below it and overall. `median` is
    exact, averaging the two middle values for an even total. Only the value counts are sorted, so the cost
    per group depends on its cardinality. This suits fixed-precision data, such as times or odds in tenths.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def value_at(position_expr: str) -> Column:
        contains_position = expr(
            f"{position_expr} BETWEEN smaller AND smaller + equal - 1"
        )
        return F.max(when(contains_position, col(value_col))).over(group_window)

    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"), *extra_aggs)
        .withColumns(
            {
                "smaller": F.sum("equal").over(ordered_window) - col("equal"),
                "total": F.sum("equal").over(group_window),
            }
        )
        .withColumn(
            "median", (value_at("(total - 1) DIV 2") + value_at("total DIV 2")) / 2
        )
    )
