import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paddock.llm import tokens, words
from paddock.llm.packing import assemble_sequences, pack_pieces, packing_report
from paddock.llm.packing_plan import (
    solve_configuration_lp,
    plan_packing,
    round_up_sizes,
)
from paddock.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.made_up import TextGenerator, create_documents_df, write_tables

TOKENIZER_EDGE_CASES = [
    "It's ΟΔΟΣ e\u0301 \u0301e 1234 don't\u3000stop <|endoftext|>x",
    "\u00a0 \u2003",
]
TOKENIZER_EDGE_CASES += [
    "İ. ÀÞßÿ, <|ENDOFTEXT|> <|endoftext|>. a.. b., . , Word. WORD word"
]
BOUNDARY_LENGTH_TEXTS = ["a " * 2047, "a " * 2048]


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def count_planned_sequences(histogram, capacity, n_groups=16):
    placements = [
        (
            entry.first_sequence + k // entry.per_sequence,
            entry.offset + k % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in plan_packing(histogram, capacity, 0.2, n_groups)
        for k in range(entry.count)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    return validate_and_count_sequences(placements, capacity)


def test_round_up_sizes_uses_equal_frequency_groups():
    sizes, demand = round_up_sizes(np.bincount([3, 4, 4, 5, 7, 9, 9, 9]), n_groups=4)
    assert (sizes.tolist(), demand.tolist()) == ([4, 5, 9], [2, 2, 4])


def test_configuration_lp_finds_optimal_solution():
    solution = solve_configuration_lp(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert sum(count for _, count in solution) == pytest.approx(452.25)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert (
        count_planned_sequences({51: 60, 27: 60, 26: 60, 23: 120}, 100, n_groups=5)
        == 90
    )


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 12))
def test_plan_places_each_piece_exactly_once(histogram, n_groups):
    count_planned_sequences(histogram, 60, n_groups)


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    histogram = {length: 10**11 // (length + 300) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048, 0.25, 64)
    n_sequences = max(
        entry.first_sequence + entry.count // entry.per_sequence for entry in plan
    )
    assert len(plan) < 20_000
    assert n_sequences * 2048 < 1.002 * sum(
        length * count for length, count in histogram.items()
    )


def test_report_matches_reference_tokenizer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 300)
    monkeypatch.setattr(words, "SLICE_BYTES", 5000)
    generator = TextGenerator(1)
    texts = [
        generator.prose(int(generator.expovariate(1 / 150)), vocabulary=900)
        for _ in range(300)
    ]
    documents = generator.numbered(
        [
            *texts,
            *[texts[0]] * 150,
            *TOKENIZER_EDGE_CASES,
            *BOUNDARY_LENGTH_TEXTS,
            generator.prose(20_000),
        ]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * 2048,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )

    rows = packing_report(spark, write_tables(tmp_path, documents)).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    n_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert n_sequences <= 1.03 * sum(row.length for row in rows) / 2048


def test_sequences_round_trip_with_whitespace_preserving_tokenizer(spark):
    generator = TextGenerator(2)
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = {
        doc_id: " \n".join(generator.words(generator.randrange(12)))
        for doc_id in range(40)
    }
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, list(texts.items())),
        path,
        max_tokens=128,
        end_id=50256,
    )
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for row in assemble_sequences(pack_pieces(pieces_df, capacity=128)).collect():
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        ):
            decoded[doc_id] = tokenizer.decode(ids[:-1].tolist())
    assert decoded == texts


def test_packs_duplicate_pieces_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(9).selectExpr(
        "3 AS length", "'mine' AS offset", "'mine' AS _part", "'mine' AS count"
    )
    rows = pack_pieces(pieces_df, capacity=10).collect()
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 10
        )
        == 3
    )
    assert {(row["_part"], row["count"]) for row in rows} == {("mine", "mine")}
    with pytest.raises(ValueError, match="9 pieces"):
        pack_pieces(pieces_df, capacity=2)
