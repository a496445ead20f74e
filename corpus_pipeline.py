"""Pipeline that cleans, deduplicates, decontaminates and packs crawled documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import stages

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages and return the position of each remaining document chunk in the training sequences.

    If `target_dir` is set, each stage's output is checkpointed there so that an interrupted run can resume.
    """
    if target_dir:
        return stages.resume_stages(spark, sf_dir, STAGES, target_dir)
    return stages.run_stages(spark, sf_dir, STAGES)
