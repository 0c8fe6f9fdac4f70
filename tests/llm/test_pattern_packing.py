import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.errors import InputError
from earshot.llm import jobs
from earshot.llm.cutting_stock import choose_patterns, price_patterns, solve_relaxation
from earshot.llm.packing import assemble_sequences
from earshot.llm.pattern_packing import PackingLayout, pack_by_patterns
from earshot.llm.tokens import BYTE_TOKENIZER, get_tokenizer_path, token_pieces
from earshot.runtime import create_local_dataframe
from tests.llm.samples import (
    make_dataframe,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences
from tests.support.tables import read_rows

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary"


def enumerate_patterns(
    lengths: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    patterns = np.array(
        list(itertools.product(*(range(count + 1) for count in max_counts)))
    )[1:]
    return patterns[patterns @ lengths <= capacity]


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_pricing_finds_highest_value_pattern(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(1, 31), 5, replace=False))
    max_counts = np.minimum(rng.integers(1, 8, 5), 30 // lengths)
    prices = np.append(rng.normal(size=4), 0.5)
    candidates = price_patterns(lengths, max_counts, prices, 30)
    assert (candidates @ lengths <= 30).all() and (candidates <= max_counts).all()
    assert (candidates @ prices).max() == pytest.approx(
        (enumerate_patterns(lengths, max_counts, 30) @ prices).max()
    )


@pytest.mark.parametrize("seed", range(10))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(20, 70), 3, replace=False))
    demand = rng.integers(5, 500, 3)
    bases = np.array(
        list(
            itertools.combinations(enumerate_patterns(lengths, 100 // lengths, 100), 3)
        )
    ).transpose(0, 2, 1)
    basic_solutions = np.linalg.solve(bases[np.abs(np.linalg.det(bases)) > 0.5], demand)

    patterns, pattern_counts = solve_relaxation(lengths, demand, 100)
    assert pattern_counts @ patterns == pytest.approx(demand, abs=1e-4)
    assert pattern_counts.sum() == pytest.approx(
        basic_solutions[(basic_solutions > -1e-9).all(axis=1)].sum(axis=1).min(),
        rel=2e-4,
    )


def test_pattern_packing_outperforms_first_fit_decreasing():
    # For these lengths, first-fit decreasing uses 11/9 times the optimal number of sequences.
    histogram = np.bincount([51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200)
    assert choose_patterns(histogram, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@pytest.mark.parametrize("scale", [1, 10**7])
def test_varied_lengths_pack_with_negligible_padding_without_splitting(scale):
    lengths = np.random.default_rng(0).lognormal(4.5, 0.9, 20_000).astype(int) % 512 + 1
    histogram = scale * np.bincount(lengths, minlength=513)
    pattern_counts = choose_patterns(histogram, 512)
    assert (
        sum(
            count * np.bincount(pattern, minlength=513)
            for pattern, count in pattern_counts.items()
        )
        == histogram
    ).all()
    assert (
        max(map(sum, pattern_counts)) <= 512
        and pattern_counts.total() <= 1.002 * scale * lengths.sum() / 512
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 24), min_size=1, max_size=60),
    st.integers(1, 4),
    st.sampled_from([0, 0.1, 1]),
)
def test_layout_places_each_token_once_without_gaps(lengths, copies, max_padding):
    lengths = sorted(lengths * copies)
    layout = PackingLayout(choose_patterns(np.bincount(lengths), 24), 24, max_padding)
    segments = [
        segment
        for columns in layout.place(np.arange(len(lengths)))
        for segment in zip(*columns, strict=True)
    ]
    piece_positions = defaultdict(list)
    sequence_positions = defaultdict(list)
    for piece, start, n_tokens, sequence, offset in segments:
        piece_positions[piece] += range(start, start + n_tokens)
        sequence_positions[sequence] += range(offset, offset + n_tokens)

    assert [piece_positions[piece] for piece in range(len(lengths))] == [
        list(range(length)) for length in lengths
    ]
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 24
        for positions in sequence_positions.values()
    )
    assert sorted(sequence_positions) == list(range(layout.n_sequences))
    assert (
        len(sequence_positions) == math.ceil(sum(lengths) / 24)
        or 1 - sum(lengths) / (24 * len(sequence_positions)) <= max_padding + 1e-12
    )
    assert max_padding < 1 or len(segments) == len(lengths)


def test_manifest_covers_each_token_once_with_minimal_sequence_count(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    rows = jobs.pattern_packed_pieces(spark, corpus_dir).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(rows):
        pieces_by_doc[row.doc_id].append(row)
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for row in pieces_by_doc.pop(doc_id):
            checksum = zlib.crc32(ids[start : start + row.length].tobytes())
            assert (row.start, row.ids_crc32, row.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += row.length
        assert start == len(ids)
    assert not pieces_by_doc
    assert count_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_splits_pieces_over_half_capacity_only_as_needed(spark):
    rows = [
        (doc_id, 0, 55, np.full(55, doc_id, "<u4").tobytes()) for doc_id in range(200)
    ]
    pieces = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, (None,) * 4, (1, 0, 0, b"")], PIECE_SCHEMA
        )
    )
    packed, repacked = (
        pack_by_patterns(pieces.repartition(n_partitions), 100).collect()
        for n_partitions in (1, 5)
    )
    assert Counter(packed) == Counter(repacked)
    assert (
        count_sequences(packed, 100) == 110 == sum(row.length == 55 for row in packed)
    )
    assert (
        count_sequences(pack_by_patterns(pieces, 100, max_padding=1).collect(), 100)
        == 200
    )


def test_sequences_preserve_tokens_with_duplicate_and_null_doc_ids(spark, tight_limits):
    pieces = token_pieces(
        make_dataframe(spark, make_dirty_documents()),
        150,
        1,
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    unpacked = Counter()
    for row in assemble_sequences(
        pack_by_patterns(pieces, 150, max_padding=0)
    ).collect():
        token_doc_ids = np.repeat(
            np.array(row.doc_ids, object), np.diff([*row.offsets, row.length])
        )
        unpacked.update(zip(token_doc_ids, np.frombuffer(row.ids, "<u4"), strict=True))
    assert unpacked == Counter(
        (row.doc_id, token_id)
        for row in pieces.collect()
        for token_id in np.frombuffer(row.ids, "<u4")
    )


def test_rejects_invalid_input(spark):
    pieces = create_local_dataframe(spark, [(1, 0, 65, b"")], PIECE_SCHEMA)
    with pytest.raises(InputError, match="do not fit"):
        pack_by_patterns(pieces, 64)
    with pytest.raises(InputError, match="share of padding"):
        pack_by_patterns(pieces, 128, max_padding=2)
