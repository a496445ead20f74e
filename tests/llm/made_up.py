"""Synthetic text data and helpers for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paddock.session import create_small_df

Documents = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "Ünï 😀 cöde\u00a0glued\x1cand\x85glued İ",
    "a\x00b a\x00b",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    def words(self, count: int, vocabulary: int = 50_000) -> list[str]:
        return [f"w{self.randrange(vocabulary)}" for _ in range(count)]

    def prose(self, count: int, vocabulary: int = 50_000) -> str:
        return " ".join(self.words(count, vocabulary))

    def lines(self, count: int) -> list[str]:
        return [f"{self.prose(self.randint(6, 14))}." for _ in range(count)]

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.randrange(10**6)}"
        return " ".join(words)

    def numbered(self, texts: Iterable[str | None]) -> Documents:
        """Append the edge-case texts and assign unique random IDs, including negative and very large values."""
        texts = [*texts, *EDGE_CASE_TEXTS]
        return list(zip(self.sample(range(-(2**61), 2**61), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, documents: Documents, partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, documents, "doc_id long, text string").repartition(
        partitions
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def write_tables(output_dir, documents: Documents, benchmark: Documents = ()) -> str:
    def to_arrow_table(rows: Documents, id_col: str) -> pa.Table:
        return pa.table(
            {id_col: [row[0] for row in rows], "text": [row[1] for row in rows]}
        ).cast(pa.schema({id_col: "int64", "text": "string"}))

    n_chars = pa.array([len(text or "") for _, text in documents], pa.int64())
    pq.write_table(
        to_arrow_table(documents, "doc_id").append_column("n_chars", n_chars),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        to_arrow_table(benchmark, "item_id"), output_dir / "benchmark.parquet"
    )
    return str(output_dir)
