"""Cleaning pipeline stages built on the document operators.

A stage takes a Spark session, the remaining documents and the input table directory. Every stage except
`pack_sequences` preserves its input columns and updates `n_chars` if it changes the text.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from paddock.llm.corpus import WORD_PATTERN, low_resource_settings, read_table, stored
from paddock.llm.decontamination import find_benchmark_items
from paddock.llm.jaccard_join import jaccard_join
from paddock.llm.line_dedup import remove_repeated_chunks
from paddock.llm.packing import build_packing_layout
from paddock.llm.quality import assess_quality
from paddock.session import delete_materialized, scratch_scope
from paddock.sources.files import Folder
from paddock.sources.tables import Table

Operator = Callable[[DataFrame], DataFrame]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filter_documents(
    docs: DataFrame, operator: Operator, condition: Column, text_col: str = "text"
) -> DataFrame:
    """Apply `operator` and filter by `condition`. Passthrough columns are nested in a struct to avoid name clashes."""
    passthrough = struct("*").dropFields("text").alias("others")
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col(text_col)
    }
    filtered = operator(docs.select("doc_id", "text", passthrough)).filter(condition)
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    return _recompute_n_chars(
        _filter_documents(docs, assess_quality, col("kept"), "clean_text")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and drop any document that has no words left as a result."""
    condition = (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return _recompute_n_chars(
        _filter_documents(docs, remove_repeated_chunks, condition)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _filter_documents(
        docs,
        partial(jaccard_join, count_links=False),
        col("doc_id").eqNullSafe(col("class_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_documents(
        docs, lambda df: find_benchmark_items(df, benchmark), ~col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return build_packing_layout(docs)


def run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        previous = docs
        docs = stored(stage(spark, docs, sf_dir), name)
        delete_materialized(previous)
    return docs


def resume_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
    target_dir: str,
) -> DataFrame:
    """Like `run_stages`, but checkpoint each stage in `target_dir` and skip stages that have already completed.

    After an application failure, at most one stage is rerun. Scratch data is deleted at the end of each stage.
    Checkpoints from a different input directory or different upstream stages are rejected. Changes to the documents
    within the input directory are not detected and require a new `target_dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    lineage = [Folder(spark, sf_dir).uri]
    for stage_number, (name, stage) in enumerate(stages, 1):
        checkpoint = Table(spark, f"{target_dir}/{stage_number}_{name}")
        if not checkpoint.exists():
            with scratch_scope(), low_resource_settings(spark):
                checkpoint.replace(
                    stage(spark, docs, sf_dir), notes={"origin": lineage}
                )
        elif checkpoint.current().notes.get("origin") != lineage:
            raise ValueError(
                f"{checkpoint.path} was made from other documents or by other stages"
            )
        docs = checkpoint.read()
        lineage = [*lineage, name]
    return docs
