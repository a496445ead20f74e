"""Pack documents into as few training sequences as possible, without splitting documents that fit in one sequence.

Spark computes a histogram of piece lengths, `packing_plan` builds a plan from it, and each piece derives its position
from its rank by length. No step collects the pieces in one place, even when the lengths are heavily skewed.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from paddock.llm.corpus import (
    read_table,
    stored,
    get_unused_column_name,
    with_struct_fields,
)
from paddock.llm.packing_plan import Placement, plan_packing
from paddock.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from paddock.operators.joins import broadcast_if_small, lookup
from paddock.operators.sequences import with_row_number
from paddock.session import delete_materialized, create_small_df

MAX_SEQUENCE_TOKENS = 2048


def _group_placements_by_length(
    spark: SparkSession, placements: list[Placement]
) -> DataFrame:
    """Group placements by length, adding `first_rank`, the rank of the first piece that each placement covers."""
    placements = sorted(placements)
    first_ranks = accumulate((placement.count for placement in placements), initial=0)
    rows = [(*placement, rank) for placement, rank in zip(placements, first_ranks)]
    placements_df = create_small_df(
        spark,
        rows,
        ", ".join(f"{name} long" for name in (*Placement._fields, "first_rank")),
    )
    return placements_df.groupBy("length").agg(collect_list(struct("*")))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    large_fraction: float = 0.25,
    n_groups: int = 64,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` so that a sequence's pieces are contiguous and fit in `capacity`.

    `pieces` must have a `length` from 1 to `capacity`; any other value, including null, raises `ValueError`. Pieces
    longer than `large_fraction` of the capacity are rounded up to at most `n_groups` sizes. Ties in length are broken
    by a row hash, so the result does not depend on partitioning, and duplicate rows each get their own position.
    Other columns are preserved unless an output column has the same name. Empty input returns an empty result.
    """
    order_col, rank_col, placements_col = (
        get_unused_column_name(pieces) + name
        for name in ("order", "rank", "placements")
    )
    tiebreakers = xxhash64(to_json(struct("*"))).alias(
        "draw"
    ), monotonically_increasing_id().alias("row")
    pieces = stored(
        pieces.withColumn(order_col, struct("length", *tiebreakers)), "pieces"
    )
    histogram = dict(
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_packing(histogram, capacity, large_fraction, n_groups)
    nested_df = pieces.select(
        order_col, struct("*").dropFields(order_col).alias("piece")
    )
    ranked_df = with_row_number(nested_df, order_col, rank_col).select(
        "piece.*", rank_col
    )
    delete_materialized(pieces)

    placements_by_length = _group_placements_by_length(pieces.sparkSession, plan).toDF(
        "length", placements_col
    )
    placement = F.filter(
        placements_col,
        lambda candidate: (col(rank_col) - candidate["first_rank"]).between(
            0, candidate["count"] - 1
        ),
    )[0]
    piece_index = col(rank_col) - placement["first_rank"]
    position = struct(
        (
            placement["first_sequence"]
            + call_function("div", piece_index, placement["per_sequence"])
        ).alias("sequence_id"),
        (
            placement["offset"]
            + piece_index % placement["per_sequence"] * placement["length"]
        ).alias("offset"),
    )
    joined_df = lookup(
        ranked_df, broadcast_if_small(placements_by_length, len(plan)), ["length"]
    )
    return with_struct_fields(joined_df, position).drop(rank_col, placements_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their token `ids` into one row per sequence, with the concatenated `ids` and the
    pieces' `doc_ids` and `offsets` for masking attention between documents."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences, with a checksum of its token IDs."""
    pieces = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        MAX_SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packing_report(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_layout` on the `documents` table."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"), tokenizer_dir)
