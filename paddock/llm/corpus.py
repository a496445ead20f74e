"""DataFrame utilities shared by the corpus operators.

Documents are rows with an integer `doc_id` and a string `text`. Operators that annotate or rewrite documents
preserve all input rows and columns. An output column overwrites an input column of the same name, and
temporary columns never collide with input columns.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from paddock.operators.joins import lookup
from paddock.session import default_settings, materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a name that no column of `df` starts with, so it is also safe to use as a prefix."""
    candidates = (f"_work{i}_" for i in count())
    return next(
        name
        for name in candidates
        if not any(column.lower().startswith(name) for column in df.columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is passed through `explode` so that downstream filters and projections do not re-evaluate it.
    """
    temp_col = get_unused_column_name(df)
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join per-document results on `doc_id` and add the fields of `build_struct(result)` as columns.

    `result` is the document's single row in `results_df` as a struct, or null if it has none. Results are much
    smaller than the texts, so a shuffle hash join builds on the results and avoids sorting the texts.
    """
    temp_col = get_unused_column_name(docs_df)
    packed_df = results_df.select(struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = docs_df.join(
        packed_df, col("doc_id") == col(temp_col)["doc_id"], "left"
    )
    return with_struct_fields(joined_df, build_struct(col(temp_col))).drop(temp_col)


def low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings that reduce disk and memory usage, unless the session already overrides them."""
    settings = {
        # Delete shuffle files when the action ends instead of waiting for garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Each Arrow batch is copied several times, off-heap and in Python, which is slow to release memory.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    return default_settings(spark, settings)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with `low_resource_settings` applied."""
    with low_resource_settings(df.sparkSession):
        return materialize(df, label)


def partitioned(df: DataFrame, min_partitions: int, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, using the session's shuffle partition count or `min_partitions` if that is larger."""
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(min_partitions, *keys)
    return df.repartition(*keys)


def count_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def distinct_documents(docs_df: DataFrame) -> DataFrame:
    """Return one `doc_id` and `text` row per uniquely identifiable document, treating null text as empty.

    Rows with the same id and text count as a single document, not as duplicates of each other. Rows whose id
    is null or maps to conflicting texts are dropped here, so no per-document result is joined back to them.
    """
    keyed_df = docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    duplicate_ids_df = (
        keyed_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return keyed_df
    duplicate_groups = lookup(
        keyed_df, duplicate_ids_df, ["doc_id"], "left_semi"
    ).groupBy("doc_id")
    deduplicated_df = (
        duplicate_groups.agg(F.min("text").alias("text"), F.max("text").alias("last"))
        .filter("text = last")
        .drop("last")
    )
    return stored(
        lookup(keyed_df, duplicate_ids_df, ["doc_id"], "left_anti").unionByName(
            deduplicated_df
        ),
        "documents",
    )
