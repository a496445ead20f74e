"""Size-limited sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. Only buckets over the size limit are split, on the next bit,
so the other shards keep their rows as the corpus grows. A bucket's ID is its prefix preceded by a 1 bit: the root is
1, and the children of bucket b are 2b and 2b + 1. The implementation uses only the DataFrame API.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from paddock.llm.corpus import (
    low_resource_settings,
    partitioned,
    read_table,
    stored,
    get_unused_column_name,
    with_struct_fields,
)
from paddock.operators.joins import broadcast_if_small, lookup
from paddock.session import delete_materialized, new_scratch_path

HASH_BITS = 62
MAX_SHARD_BYTES = 64 << 20
DEFAULT_KEYS = ("doc_id", "text")

# Each aggregation pass covers this many additional hash bits, resolving that many levels of splits at once.
BITS_PER_PASS = 12

# Limits the broadcast to tens of megabytes. Larger directories use a shuffle join.
MAX_BROADCAST_SLOTS = 300_000

# Upper bound on the average number of text bytes written per task.
BYTES_PER_TASK = 256 << 20


def _leaf_bucket_id(keys: Sequence[str]) -> Column:
    """Return the ID of the deepest bucket that the row could belong to."""
    return shiftrightunsigned(xxhash64(*keys), 64 - HASH_BITS).bitwiseOR(
        lit(1 << HASH_BITS)
    )


def _ancestor_bucket_id(bucket_id: Column, levels: Column | int) -> Column:
    return call_function("shiftright", bucket_id, lit(levels))


def _row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _compute_buckets(
    row_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created at depths `min_depth` to `max_depth`, with `splits` set on those that split further."""
    agg_funcs = {"n_bytes": F.sum, "n_rows": F.sum, "lowest": F.min, "highest": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    address, depth = col("address"), col("depth")
    sibling_window = Window.partitionBy(_ancestor_bucket_id(col("shard_id"), 1))
    parent_stats = [
        agg_funcs[name](name).over(sibling_window)
        for name in ("n_bytes", "lowest", "highest")
    ]
    return (
        row_sizes.withColumns({"n_rows": lit(1), "lowest": address, "highest": address})
        .groupBy(_ancestor_bucket_id(address, HASH_BITS - max_depth).alias("cell"))
        .agg(*agg_exprs)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            "depth",
            _ancestor_bucket_id(col("cell"), max_depth - depth).alias("shard_id"),
        )
        .agg(*agg_exprs)
        .withColumn("exists", (depth == 0) | should_split(*parent_stats))
        .filter("exists")
        .withColumn(
            "splits", should_split(col("n_bytes"), col("lowest"), col("highest"))
        )
    )


def plan_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Return one row per non-empty shard: `shard_id`, `depth` in hash bits, `n_bytes` of text and `n_rows`."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_sizes = stored(
        docs.select(
            _leaf_bucket_id(keys).alias("address"), _row_bytes().alias("n_bytes")
        ),
        "row-sizes",
    )
    unassigned_df = row_sizes
    min_depth = 0
    bucket_dfs = []
    while True:
        max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
        bucket_dfs.append(
            stored(
                _compute_buckets(unassigned_df, min_depth, max_depth, max_bytes),
                "buckets",
            )
        )
        buckets_to_split = (
            bucket_dfs[-1]
            .filter(col("splits") & (col("depth") == max_depth))
            .select("shard_id")
        )
        if buckets_to_split.isEmpty():
            break
        unassigned_df = row_sizes.withColumn(
            "shard_id", _ancestor_bucket_id(col("address"), HASH_BITS - max_depth)
        )
        unassigned_df = lookup(
            unassigned_df, buckets_to_split, ["shard_id"], "left_semi"
        )
        min_depth = max_depth + 1
    delete_materialized(row_sizes)
    return (
        reduce(DataFrame.union, bucket_dfs)
        .filter("NOT splits")
        .select("shard_id", "depth", "n_bytes", "n_rows")
    )


def _build_shard_directory(shards: DataFrame, global_depth: int) -> DataFrame:
    """Map each `global_depth`-bit prefix to its shards. Shallower shards span several slots; deeper ones share one."""
    shard_id = col("shard_id")
    spare_bits = global_depth - col("depth")
    covered_slots = sequence(
        call_function("shiftleft", shard_id, spare_bits),
        call_function("shiftleft", shard_id + 1, spare_bits) - 1,
    )
    slots = when(spare_bits >= 0, covered_slots).otherwise(
        array(_ancestor_bucket_id(shard_id, -spare_bits))
    )
    entries = shards.withColumn("slot", explode(slots))
    return entries.groupBy("slot").agg(
        collect_list(struct("shard_id", "depth", "n_bytes"))
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Assign each row to a shard by hashing `keys`, limiting each shard to `max_bytes` of UTF-8 text.

    Adds `shard_id`, `hash_prefix` (the shard's prefix as a bit string), `n_bytes`, `shard_bytes` and `oversized`. Rows
    with equal keys have the same hash, so duplicates always share a shard. If they, or a single very long text, exceed
    the limit, they get a dedicated shard flagged as `oversized`. A shard exactly at the limit is not oversized.

    Null text counts as zero bytes, and null keys are hashed like any other value. Other columns are preserved unless
    an output column has the same name. Empty input produces no shards.
    """
    return _with_shard_assignment(
        docs, plan_shards(docs, max_bytes, keys), max_bytes, keys
    )


def _with_shard_assignment(
    docs: DataFrame, shards: DataFrame, max_bytes: int, keys: Sequence[str]
) -> DataFrame:
    n_shards, max_depth = shards.agg(count("*"), F.max("depth")).first()
    # Cap the depth so that a few very deep shards cannot grow the directory exponentially.
    global_depth = min(max_depth or 0, n_shards.bit_length())
    address_col, slot_col, entries_col = (
        get_unused_column_name(docs) + name for name in ("address", "slot", "entries")
    )
    directory = _build_shard_directory(shards, global_depth).toDF(slot_col, entries_col)

    df = docs.withColumn(address_col, _leaf_bucket_id(keys)).withColumn(
        slot_col, _ancestor_bucket_id(col(address_col), HASH_BITS - global_depth)
    )
    df = lookup(
        df,
        broadcast_if_small(directory, 2**global_depth + n_shards, MAX_BROADCAST_SLOTS),
        [slot_col],
    )
    shard = F.filter(
        entries_col,
        lambda entry: _ancestor_bucket_id(col(address_col), HASH_BITS - entry["depth"])
        == entry["shard_id"],
    )[0]
    assignment = struct(
        shard["shard_id"].alias("shard_id"),
        substring(F.bin(shard["shard_id"]), 2, HASH_BITS).alias("hash_prefix"),
        _row_bytes().alias("n_bytes"),
        shard["n_bytes"].alias("shard_bytes"),
        (shard["n_bytes"] > max_bytes).alias("oversized"),
    )
    return with_struct_fields(df, assignment).drop(address_col, slot_col, entries_col)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Write each shard from `assign_shards` as one Parquet file under a new `output_dir`, and return the written rows.

    The number of write tasks scales with the total text size. An `oversized` shard can be arbitrarily large, so its
    rows are not shuffled to a single task: it is written as up to one file per source partition.
    """
    spark = docs.sparkSession
    shards = plan_shards(docs, max_bytes, keys)
    assigned_df = _with_shard_assignment(docs, shards, max_bytes, keys)
    n_tasks = (shards.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_TASK + 1
    partitioned_df = partitioned(
        assigned_df, n_tasks, "shard_id", when(col("oversized"), spark_partition_id())
    )
    with low_resource_settings(spark):
        partitioned_df.write.partitionBy("shard_id").parquet(
            output_dir, compression="zstd"
        )
    return spark.read.schema(assigned_df.schema).parquet(output_dir)


def shard_documents(
    spark: SparkSession, sf_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text, and return each document's shard assignment."""
    sharded_df = write_shards(
        read_table(spark, sf_dir, "documents"),
        target_dir or new_scratch_path(spark, "shards"),
    )
    return sharded_df.select(
        "doc_id", "shard_id", "hash_prefix", "n_bytes", "shard_bytes", "oversized"
    )
