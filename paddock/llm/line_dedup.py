"""Deduplicate blocks of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum. Boundaries therefore
depend only on nearby lines, so a shared block is split the same way wherever it appears. Chunks are first matched
by hash, which avoids shuffling text. Candidate duplicates are then compared byte for byte.

A *line* here includes any blank lines that follow it, so gaps between paragraphs never form a chunk.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paddock.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    distinct_documents,
    evaluate_once,
    read_table,
    stored,
    total,
    join_document_results,
)
from paddock.operators.joins import lookup
from paddock.session import delete_materialized

LINE_BREAK_PATTERN = rf"\n(?=[\x20\x09\x0B-\x0D]*+[^{WHITESPACE_CHARS}])"


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash covers `window` lines, and a boundary is its minimum within `radius` lines on either side.
    Chunks average 2 * `radius` + 1 lines and are longer than `radius` lines unless the whole text is that short.
    """

    window: int = 2
    radius: int = 1

    def __post_init__(self):
        if not 1 <= self.window <= 64 or self.radius < 1:
            raise ValueError("window must be from 1 to 64, and radius at least 1")


def _lines() -> Column:
    return split("text", LINE_BREAK_PATTERN)


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the `window` lines ending at each line."""

    def hash_window(window_hash: Column, index: Column) -> Column:
        for lag in range(1, window):
            lagged_hash = coalesce(get(line_hashes, index - lag), lit(0))
            window_hash = window_hash.bitwiseXOR(
                shiftleft(lagged_hash, lag).bitwiseOR(
                    shiftrightunsigned(lagged_hash, 64 - lag)
                )
            )
        return window_hash

    return transform(line_hashes, hash_window)


def split_into_chunks(lines: Column, chunking: ChunkingConfig) -> Column:
    """Split an array of lines into chunks, each a struct of `start` (zero-based) and `end` (exclusive)."""
    n_lines, radius = size(lines), chunking.radius

    def find_boundaries(window_hashes: Column) -> Column:
        def boundary_after(window_hash: Column, index: Column) -> Column:
            is_boundary = (index >= radius) & (index + radius + 1 < n_lines)
            for distance in range(1, radius + 1):
                is_boundary &= (window_hash < get(window_hashes, index - distance)) & (
                    window_hash <= get(window_hashes, index + distance)
                )
            return when(is_boundary, index + 1)

        return F.filter(
            transform(window_hashes, boundary_after),
            lambda boundary: boundary.isNotNull(),
        )

    def build_ranges(boundaries: Column) -> Column:
        starts = concat(array(lit(0)), boundaries)
        ends = concat(boundaries, array(n_lines))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    line_hashes = transform(lines, lambda line: xxhash64(line))
    return evaluate_once(
        evaluate_once(
            evaluate_once(
                line_hashes, lambda hashes: _rolling_hashes(hashes, chunking.window)
            ),
            find_boundaries,
        ),
        build_ranges,
    )


def _slice_chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["start"] + 1, chunk["end"] - chunk["start"])


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _hash_chunks(documents: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the line range and hash of each chunk that has words on at least two lines."""

    def build_hashed_chunks(lines: Column) -> Column:
        def is_multi_line(chunk: Column) -> Column:
            return (
                size(
                    F.filter(
                        _slice_chunk_lines(lines, chunk),
                        lambda line: line.rlike(WORD_PATTERN),
                    )
                )
                > 1
            )

        chunks = F.filter(split_into_chunks(lines, chunking), is_multi_line)
        return transform(
            chunks,
            lambda chunk: chunk.withField(
                "hash", _chunk_hash(_slice_chunk_lines(lines, chunk))
            ),
        )

    return documents.select(
        "doc_id", inline(evaluate_once(_lines(), build_hashed_chunks))
    )


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("chunks")
    )


def find_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of each multi-line chunk that is byte-identical to an earlier chunk.

    Chunks are ordered by `doc_id`, then by position in the text. Occurrences are only counted or reduced to the
    earliest, with map-side partial aggregation, so a very common chunk does not cause skew.
    """
    documents = distinct_documents(docs)
    chunks = stored(_hash_chunks(documents, chunking), "chunks")
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = stored(
        lookup(chunks, duplicate_hashes, ["hash"], "left_semi").drop("hash"), "chunks"
    )

    def with_content(lines: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: chunk.withField(
                "content", array_join(_slice_chunk_lines(lines, chunk), "\n")
            ),
        )

    first_occurrences = (
        documents.join(
            _group_chunks_by_document(candidates).hint("shuffle_hash"), "doc_id"
        )
        .select("doc_id", inline(evaluate_once(_lines(), with_content)))
        .groupBy(col("content").cast("binary"))
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select("earliest.*")
    )
    duplicates = stored(
        candidates.join(first_occurrences, ["doc_id", "start"], "left_anti"), "chunks"
    )
    delete_materialized(documents, chunks, candidates)
    return duplicates


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate multi-line chunks from `text`, keeping the first occurrence of each in the corpus.

    Adds `removed_chunks` (`start` and `end` line offsets in the input) and `n_removed_lines`. A single repeated
    line is kept, and a later duplicate of a whole multi-line text becomes empty.

    Null, empty and single-line texts are unchanged, and long texts are never truncated. Duplicate rows count as one
    document and all receive its result. Rows whose id is null or shared by different texts are excluded from
    matching and left unchanged. Other columns are preserved unless their name matches an output column. Empty input
    produces empty output.
    """

    def build_dedup_fields(doc_result: Column) -> Column:
        removed_chunks = coalesce(doc_result["chunks"], array())

        def join_retained_lines(lines: Column) -> Column:
            starts = array_prepend(removed_chunks["end"], 0)
            ends = array_append(removed_chunks["start"], size(lines))
            segments = zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
            return array_join(flatten(segments), "\n")

        return struct(
            when(doc_result.isNull(), col("text"))
            .otherwise(evaluate_once(_lines(), join_retained_lines))
            .alias("text"),
            removed_chunks.alias("removed_chunks"),
            (total(removed_chunks["end"]) - total(removed_chunks["start"])).alias(
                "n_removed_lines"
            ),
        )

    return join_document_results(
        docs,
        _group_chunks_by_document(find_duplicate_chunks(docs, chunking)),
        build_dedup_fields,
    )


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's deduplicated text and the number of chunks and lines removed."""
    deduplicated = remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
    n_chunks = size("removed_chunks").cast("long").alias("n_removed_chunks")
    return deduplicated.select("doc_id", "text", n_chunks, "n_removed_lines")
