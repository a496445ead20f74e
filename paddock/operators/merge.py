"""Deduplication, upserts, unions and unique key validation."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class UniqueKeyError(ValueError):
    """Raised when a unique key column contains nulls or duplicates."""


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key according to `order_by`.

    Spark applies the limit within each input partition before the shuffle, so even a skewed key shuffles
    only one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows whose key is in `updates_df` and insert the other updates. Keys must be non-null."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df.select(*target_df.columns)).select(
        *target_df.columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise `UniqueKeyError`, with an example value, if the key column contains nulls or duplicates."""
    key_counts = df.groupBy(key).count()
    violation = key_counts.filter(col(key).isNull() | (col("count") > 1)).first()
    if violation is not None:
        raise UniqueKeyError(
            f"{key} must be unique and not null, but {violation[0]!r} has {violation[1]} row(s)"
        )
