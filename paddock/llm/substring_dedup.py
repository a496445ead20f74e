"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can repeat only if all shorter windows inside it do, so only the first level scans every window in the
corpus. Each later level doubles the window length by combining the hashes of two adjacent repeated windows, until
no candidates remain. The texts are not reread between levels. A window's hash is stored in its `name` field.

Each level needs two shuffles: by hash, to find repeated windows and their first occurrences, and then by document,
to pair adjacent windows. Only the first occurrence of a hash in each batch is shuffled by hash, so even a passage
shared by a third of all documents causes no skew.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    lit,
    min_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    when,
    zip_with,
)

from paddock.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    distinct_documents,
    evaluate_once,
    read_table,
    stored,
    count_text_bytes,
    text_or_empty,
    total,
    join_document_results,
    extract_words,
)
from paddock.llm.parcels import PACKED_BATCH_SCHEMA, RecordPartitioner, shuffle_by_group
from paddock.llm.words import (
    combine_hashes,
    mix_hash,
    concat_ranges,
    find_run_boundaries,
    split_batches,
    split_words,
)
from paddock.session import delete_materialized

OCCURRENCE_DTYPE = np.dtype(
    [("name", "u8"), ("doc_id", "i8"), ("start", "u4"), ("state", "u1")]
)
ALONE, FIRST, LATER = range(3)

WINDOWS_PER_GROUP = 1_000_000
BYTES_PER_WORD = 6

# A hash collision between seed windows only adds a candidate, so the first and largest level can use shorter hashes.
SEED_HASH_BITS = 56

LEVEL_SCHEMA = f"{PACKED_BATCH_SCHEMA}, doc_id long, starts array<int>, ends array<int>"


def _build_partitioners(n_windows: int) -> tuple[RecordPartitioner, RecordPartitioner]:
    """Return the by-hash and by-document partitioners. Both partition windows already marked LATER by document."""
    n_groups = n_windows // WINDOWS_PER_GROUP + 1

    def by_document(windows: np.ndarray) -> np.ndarray:
        return mix_hash(windows["doc_id"].astype(np.uint64)) % n_groups

    def by_name(windows: np.ndarray) -> np.ndarray:
        return np.where(
            windows["state"] == LATER, by_document(windows), windows["name"] % n_groups
        )

    return RecordPartitioner(OCCURRENCE_DTYPE, n_groups, by_name), RecordPartitioner(
        OCCURRENCE_DTYPE, n_groups, by_document
    )


def _build_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    windows = np.zeros(len(hashes), OCCURRENCE_DTYPE)
    windows["name"], windows["doc_id"], windows["start"] = hashes, doc_ids, starts
    return windows


def _mark_duplicates(windows: np.ndarray) -> np.ndarray:
    """Among windows that share a hash, mark the earliest as FIRST and the rest as LATER, in place."""
    hashes = np.ascontiguousarray(windows["name"])
    order = np.argsort(hashes)
    sizes = np.diff(find_run_boundaries(hashes[order]))
    duplicate_indices, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, np.cumsum(sizes) - sizes), sizes
        )

    in_first_document = is_group_min(windows["doc_id"][duplicate_indices])
    is_first = is_group_min(
        np.where(
            in_first_document,
            windows["start"][duplicate_indices],
            np.iinfo(np.uint32).max,
        )
    )
    windows["state"][duplicate_indices] = np.where(is_first, FIRST, LATER)
    return windows


def _generate_seed_windows(
    length: int,
    name_bits: int,
    by_name: RecordPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        counts = words.window_counts(length)
        hashes = words.window_hashes(length) >> (64 - name_bits)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        yield by_name.pack(
            _mark_duplicates(
                _build_occurrences(
                    hashes, doc_ids, concat_ranges(np.zeros_like(counts), counts)
                )
            )
        )


def _find_repeated_windows(
    by_name: RecordPartitioner,
    by_document: RecordPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield repeated windows partitioned by document, buffering only one window per hash between chunks."""
    for _, chunks in by_name.unpack(batches):
        earliest = np.empty(0, OCCURRENCE_DTYPE)
        for chunk in chunks:
            is_known_duplicate = chunk["state"] == LATER
            windows = _mark_duplicates(
                np.concatenate([earliest, chunk.compress(~is_known_duplicate)])
            )
            is_duplicate = windows["state"] == LATER
            yield by_document.pack(
                np.concatenate(
                    [chunk.compress(is_known_duplicate), windows.compress(is_duplicate)]
                )
            )
            earliest = windows.compress(~is_duplicate)
        yield by_document.pack(earliest.compress(earliest["state"] == FIRST))


def _merge_windows_into_spans(
    positions: np.ndarray, length: int, n_documents: int
) -> dict[str, pa.Array]:
    """Merge sorted windows, each encoded as document index * 2^32 + start, into word spans per document."""
    first_positions = positions[np.diff(positions, prepend=-length - 1) > length]
    last_positions = positions[
        np.diff(positions, append=np.iinfo(np.int64).max) > length
    ]
    offsets = pa.array(
        np.searchsorted(first_positions >> 32, np.arange(n_documents + 1)), pa.int32()
    )
    return {
        "starts": pa.ListArray.from_arrays(offsets, first_positions.astype(np.int32)),
        "ends": pa.ListArray.from_arrays(
            offsets, (last_positions + length).astype(np.int32)
        ),
    }


def _double_window_length(
    length: int,
    with_spans: bool,
    by_document: RecordPartitioner,
    by_name: RecordPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with a repeated window, plus packed candidate windows of twice the length."""
    for _, chunks in by_document.unpack(batches):
        windows = np.concatenate(list(chunks))
        doc_ids = np.unique(
            windows["doc_id"][find_run_boundaries(windows["doc_id"])[:-1]]
        )
        positions = (np.searchsorted(doc_ids, windows["doc_id"]) << 32) | windows[
            "start"
        ]
        order = np.argsort(positions)
        windows = windows.take(order)
        positions = positions[order]

        left = np.flatnonzero(positions[length:] == positions[:-length] + length)
        hashes = combine_hashes(windows["name"][left], windows["name"][left + length])
        candidates = by_name.pack(
            _mark_duplicates(
                _build_occurrences(
                    hashes, windows["doc_id"][left], windows["start"][left]
                )
            )
        )

        spans = _merge_windows_into_spans(
            positions[(windows["state"] == LATER) & with_spans], length, len(doc_ids)
        )
        tables = [pa.table(candidates), pa.table({"doc_id": doc_ids, **spans})]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, seed: int = 10
) -> DataFrame:
    """Return one row per document containing `window` consecutive words that also occur elsewhere in the corpus.

    `starts` and `ends` delimit the word spans (0-based, end exclusive) covered by windows that also occur earlier,
    either under a smaller `doc_id` or earlier in the same text. `longest_repeat` is the window length of the last
    level the document reached, counting first occurrences: its longest repeated passage has at least that many
    words and fewer than twice as many. `seed` is the window length of the first level, and `window` must be `seed`
    times a power of two. Windows are compared by 64-bit hash.
    """
    if seed < 1 or window < seed or window % seed or (window // seed).bit_count() != 1:
        raise ValueError("window must be seed times a power of two")
    documents = distinct_documents(docs)
    n_windows = count_text_bytes(documents) // BYTES_PER_WORD
    input_partitioner, _ = _build_partitioners(n_windows)
    # A window's partition depends on its batch. Sort so that a retried task produces the same batches.
    candidates = documents.sortWithinPartitions("doc_id").mapInArrow(
        partial(
            _generate_seed_windows,
            seed,
            SEED_HASH_BITS if seed < window else 64,
            input_partitioner,
        ),
        PACKED_BATCH_SCHEMA,
    )

    length = seed
    previous = candidates
    level_results = []
    while n_windows or length <= window:
        by_name, by_document = _build_partitioners(n_windows)
        repeats = shuffle_by_group(candidates, input_partitioner).mapInArrow(
            partial(_find_repeated_windows, input_partitioner, by_document),
            PACKED_BATCH_SCHEMA,
        )
        double_windows = partial(
            _double_window_length, length, length == window, by_document, by_name
        )
        level = stored(
            shuffle_by_group(repeats, by_document).mapInArrow(
                double_windows, LEVEL_SCHEMA
            ),
            "windows",
        )
        delete_materialized(previous)
        if length >= window:
            matches = level.filter("doc_id IS NOT NULL").select(
                "doc_id", "starts", "ends", lit(length).alias("length")
            )
            level_results.append(stored(matches, "repeats"))
        candidates = level.filter("n_records > 0").select(
            "group", "n_records", "payload"
        )
        n_windows = candidates.agg(F.sum("n_records")).first()[0] or 0
        length = 2 * length
        previous = level
        input_partitioner = by_name
    delete_materialized(previous, documents)

    spans = [min_by(name, "length").alias(name) for name in ("starts", "ends")]
    return (
        reduce(DataFrame.union, level_results)
        .groupBy("doc_id")
        .agg(*spans, F.max("length").alias("longest_repeat"))
    )


def _remove_spans(starts: Column, ends: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        segments = zip_with(
            array_prepend(ends, 0),
            array_append(starts, size(words)),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return array_join(flatten(segments), "")

    return evaluate_once(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0),
        join_remaining_words,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, seed: int = 10
) -> DataFrame:
    """Remove from `text` every word covered by a window of `window` words that also occurs earlier.

    Duplicates are detected on the original text. Each word is removed with its trailing whitespace, and the rest
    of the text is preserved. Adds `removed_spans` (`start` and `end` as word offsets into the input), `n_removed`
    and `longest_repeat` (0 if nothing repeats); see `find_duplicate_spans`.

    Null, empty and short texts are unchanged, and long texts are never truncated. Duplicate rows count as one
    document and get the same result. Rows whose id is null or shared by different texts are excluded from matching
    and left unchanged. Other columns are preserved unless an output column has the same name. Empty input returns
    an empty result.
    """

    def build_result(match: Column) -> Column:
        starts, ends = (coalesce(match[name], array()) for name in ("starts", "ends"))
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return struct(
            when(size(starts) > 0, _remove_spans(starts, ends))
            .otherwise(col("text"))
            .alias("text"),
            spans.alias("removed_spans"),
            (total(ends) - total(starts)).alias("n_removed"),
            coalesce(match["longest_repeat"], lit(0)).alias("longest_repeat"),
        )

    return join_document_results(
        docs, find_duplicate_spans(docs, window, seed), build_result
    )


def substring_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per document, the number of words removed as 20-word duplicates and a SHA-256 of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduplicated.withColumn("kept", extract_words(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "longest_repeat",
    )
