"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring texts by perplexity.

Tokens are ASCII-lower-cased words, plus one end token per text. A text's first n-grams are padded with start
markers. N-grams are not pruned.

Training runs one aggregation by n-gram hash per order, starting with the highest. Lower orders need counts of
*distinct* longer n-grams, which cannot be derived from hashes alone. They therefore rescan the texts, and each of
the c occurrences of a longer n-gram contributes 1/c. This avoids both a join and skew from grouping all n-grams
of a frequent word.
"""

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit

from paddock.llm.corpus import read_table, count_text_bytes, with_struct_fields
from paddock.llm.hash_arrays import (
    ShardedHashTable,
    compute_shard_bits,
    distribute_hash_table,
    write_hash_table,
)
from paddock.llm.parcels import PACKED_BATCH_SCHEMA
from paddock.llm.words import (
    sizes_to_offsets,
    combine_hashes,
    mix_hash,
    concat_ranges,
    split_batches,
    split_words,
    iter_text_slices,
)
from paddock.session import new_scratch_path
from paddock.sources.files import Folder, OwnedFolder

START, END = mix_hash(np.array([1, 2], np.uint64))

# Indices of the statistics stored per n-gram; the highest order stores only COUNT. COUNT is the Kneser-Ney count
# (distinct left extensions, or occurrences at the highest order). CONTEXT_TOTAL and CONTEXT_DISCOUNT sum the counts
# and discounts of the n-grams that have this one as their context. OCCURRENCES is always the last column.
COUNT = 0
CONTEXT_TOTAL = 1
CONTEXT_DISCOUNT = 2
OCCURRENCES = -1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BYTES_PER_TOKEN = 6
MODEL_FILE = "model.json"
SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


class Order(NamedTuple):
    """The hash table and statistics for one n-gram order. `frequencies` holds the counts of counts for 1-4 and 5+."""

    arrays: ShardedHashTable
    frequencies: list[int]
    total_count: int
    occurrences: int

    def discount(self, counts: np.ndarray) -> np.ndarray:
        n = [0, *self.frequencies]
        discounts = FALLBACK_DISCOUNTS
        if all(n[1:5]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        return np.array([0, *discounts])[np.minimum(counts, 3).astype(np.intp)]


class LanguageModel(NamedTuple):
    """A persisted n-gram model. `orders` is in ascending order, starting with unigrams."""

    orders: list[Order]

    @property
    def n_tokens(self) -> int:
        return self.orders[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        return sum(self.orders[0].frequencies)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each position, for n up to `order`, and each text's start offset.

    A text occupies one position for its start marker, one per word and one for its end token.
    """
    words = split_words(texts, pc.ascii_lower)
    offsets = sizes_to_offsets(words.sizes + 2)
    starts = offsets[:-1]
    tokens = np.full(offsets[-1], END)
    tokens[starts] = START
    tokens[concat_ranges(starts + 1, words.sizes)] = words.hashes()
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(combine_hashes(np.roll(ngrams[-1], 1), tokens))
        ngrams[-1][starts] = START
    return ngrams, starts


def _count_ngrams(
    length: int,
    arrays: ShardedHashTable,
    longer: Order | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    read_higher_order = longer and longer.arrays.reader()
    for batch in split_batches(batches):
        ngrams, starts = _hash_ngrams(batch["text"], length + bool(longer))
        sums = np.ones((arrays.width, len(ngrams[0])))
        sums[OCCURRENCES, starts] = 0
        if longer:
            extension_stats = read_higher_order(ngrams[length])
            sums[COUNT] = weights = sums[OCCURRENCES] / np.maximum(
                extension_stats[OCCURRENCES], 1
            )
            sums[CONTEXT_TOTAL] = np.roll(weights * extension_stats[COUNT], -1)
            sums[CONTEXT_DISCOUNT] = np.roll(
                weights * longer.discount(extension_stats[COUNT]), -1
            )
        yield arrays.pack(ngrams[length - 1], sums)


def _round_counts(sums: np.ndarray) -> np.ndarray:
    """Remove floating-point error from the summed fractional weights. All sums except discounts are integers."""
    rounded = np.rint(sums)
    if sums.shape[1] > CONTEXT_DISCOUNT:
        rounded[:, CONTEXT_DISCOUNT] = sums[:, CONTEXT_DISCOUNT].round(9)
    return rounded


def _compute_shard_totals(
    arrays: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in filter(None, map(arrays.map_shard, batch["id"].to_pylist())):
            ngrams_per_code = np.bincount(shard.codes)
            values = shard.values.astype(np.int64)
            counts = values[:, COUNT]
            totals = {
                "total_count": counts * ngrams_per_code,
                "occurrences": values[:, OCCURRENCES] * ngrams_per_code,
            }
            yield pa.record_batch(
                {"band": np.minimum(counts, 5), "ngrams": ngrams_per_code, **totals}
            )


def _compute_order_stats(spark: SparkSession, arrays: ShardedHashTable) -> Order:
    schema = "band long, ngrams long, total_count long, occurrences long"
    shard_totals = spark.range(arrays.n_shards).mapInArrow(
        partial(_compute_shard_totals, arrays), schema
    )
    bucket_totals = np.zeros((6, 3), np.int64)
    for bucket, *sums in (
        shard_totals.groupBy("band")
        .sum("ngrams", "total_count", "occurrences")
        .collect()
    ):
        bucket_totals[bucket] = sums
    return Order(
        arrays,
        bucket_totals[1:, 0].tolist(),
        *bucket_totals[:, 1:].sum(axis=0).tolist(),
    )


def train_model(
    docs: DataFrame, order: int = 3, model_dir: str | None = None
) -> LanguageModel:
    """Train an n-gram model on the `text` column and save it to `model_dir` (a scratch directory by default).

    A null text is treated as empty and contributes only an end token. Duplicate rows are each counted, and other
    columns are ignored. A model trained on no texts has only the unknown token and assigns it probability 1.

    Model size grows with the training data, by about 1.2 bytes per input byte at order 3. Scoring uses random access
    and is fast as long as the model fits in a host's page cache, so train on a curated corpus to score a far larger one.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_dir = model_dir or new_scratch_path(spark, "language-model")
    if Folder(spark, model_dir).has(MODEL_FILE):
        raise FileExistsError(f"{model_dir} already holds a model")
    shard_bits = compute_shard_bits(count_text_bytes(texts) // BYTES_PER_TOKEN)
    orders, higher_order = [], None
    for length in range(order, 0, -1):
        table = ShardedHashTable(
            OwnedFolder(spark, model_dir, f"order{length}-").uri,
            shard_bits,
            4 if higher_order else 1,
        )
        write_hash_table(
            texts.mapInArrow(
                partial(_count_ngrams, length, table, higher_order), PACKED_BATCH_SCHEMA
            ),
            table,
            _round_counts,
        )
        distribute_hash_table(spark, table)
        higher_order = _compute_order_stats(spark, table)
        orders.insert(0, higher_order)
    Folder(spark, model_dir).create(MODEL_FILE, json.dumps(orders))
    return LanguageModel(orders)


def load_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model that `train_model` saved to `model_dir`, in this or another Spark session."""
    metadata = json.loads(Folder(spark, model_dir).read(MODEL_FILE))
    orders = [
        Order(ShardedHashTable(*table_fields), *totals)
        for table_fields, *totals in metadata
    ]
    for order in orders:
        distribute_hash_table(spark, order.arrays)
    return LanguageModel(orders)


def _interpolate_probabilities(
    model: LanguageModel, ngram_stats: list[np.ndarray]
) -> np.ndarray:
    """Interpolate from a uniform distribution over the vocabulary and the unknown token up to the highest order."""
    unigrams = model.orders[0]
    context_total = unigrams.total_count
    context_discount = unigrams.discount(np.arange(1, 6)) @ unigrams.frequencies
    probability = np.full(ngram_stats[0].shape[1], 1 / (model.vocabulary_size + 1))
    for order, sums in zip(model.orders, ngram_stats):
        mass = (
            sums[COUNT] - order.discount(sums[COUNT]) + context_discount * probability
        )
        np.divide(mass, context_total, out=probability, where=context_total > 0)
        if len(sums) > CONTEXT_DISCOUNT:
            context_total = np.roll(sums[CONTEXT_TOTAL], 1)
            context_discount = np.roll(sums[CONTEXT_DISCOUNT], 1)
    return probability


def _compute_scores(
    model: LanguageModel, ngram_stats: list[np.ndarray], starts: np.ndarray
) -> pa.Array:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    occurrences = ngram_stats[0][OCCURRENCES]
    n_tokens = sum_per_text(np.ones(len(occurrences), np.int64))
    score = sum_per_text(np.log10(_interpolate_probabilities(model, ngram_stats)))
    fields = {
        "n_tokens": n_tokens,
        "n_known": sum_per_text((occurrences > 0).astype(np.int64)),
        "unigram_score": sum_per_text(
            np.log10((occurrences + 1) / (model.n_tokens + model.vocabulary_size + 1))
        ),
        "score": score,
        "perplexity": 10 ** (-score / n_tokens),
    }
    return pa.record_batch(fields).to_struct_array()


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's log10 probability (`score`) and per-token `perplexity`, without a shuffle.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `unigram_score`, a baseline log10 probability from
    a unigram model with add-one smoothing. A null text is scored as empty. Rows are scored independently, regardless
    of id. Other columns are preserved unless their name matches an output column. Empty input produces empty output.
    """

    @arrow_udf(SCORES_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        readers = [order.arrays.reader() for order in model.orders]
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                ngrams, starts = _hash_ngrams(texts[text_slice], len(readers))
                yield _compute_scores(
                    model,
                    [read(hashes) for read, hashes in zip(readers, ngrams)],
                    starts,
                )

    return with_struct_fields(docs, score("text"))


def is_held_out() -> Column:
    """Return a predicate that holds out about one in seven documents by id hash. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_model(docs.filter(~is_held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
