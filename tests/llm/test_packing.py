import bisect
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from earshot.errors import InputError
from earshot.llm import jobs
from earshot.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from earshot.llm.tokens import DEFAULT_TOKENIZER, Encoder, read_tokenizer, token_pieces
from earshot.runtime import create_local_dataframe
from tests.llm.samples import (
    make_dataframe,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

FRAGMENTS = "ab|Cd|É|ß|İ|Σ|́|'|'s|'LL|.|!!|_|7| |\n|\x0b|\x1c|\xa0|漢|😀|×".split("|")


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])).map(
        "".join
    )
    | st.text()
)
def test_encoder_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    ids = np.frombuffer(
        encoder.encode(pa.array(["skipped", text, "", "other row"])[1:])[0].as_py(),
        "<u4",
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_skips_fast_path_for_custom_normalizer():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Replace("two words", "one")
    ids = np.frombuffer(
        Encoder(tokenizer.to_str()).encode(pa.array(["just two words"]))[0].as_py(),
        "<u4",
    )
    assert tokenizer.decode(ids) == "just one"


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = random.Random(1).choices(range(1, 21), k=400), [20]
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 20)
    ):
        candidates = [
            [*gaps[:index], gap - length, *gaps[index + 1 :]]
            for index, gap in enumerate(gaps)
            if gap >= length
        ]
        if len(gaps) > math.ceil(sum(lengths) / 20):
            candidates = candidates[:-1] or candidates
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )
        gaps += [20] * (gaps[-1] < 20)


def test_manifest_covers_all_tokens_with_near_minimal_sequence_count(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = jobs.packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 4096) <= sum(row.length for row in rows) / 4096 + 3


def test_batch_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, min(64, 1 + int(rng.expovariate(1 / 14)))) for doc_id in range(2000)
    ] + [(7, 0, 9)] * 1000
    pieces = create_local_dataframe(
        spark, [*rows, (None, None, None)], "doc_id bigint, piece int, length bigint"
    )
    packed, repacked = (
        pack_pieces(
            with_conflicting_columns(pieces.repartition(n)), 64, lot_pieces=1000
        ).collect()
        for n in (1, 5)
    )
    assert len(packed) == 3001 and Counter(packed) == Counter(repacked)
    assert count_sequences(packed, 64) <= 1.03 * sum(length for *_, length in rows) / 64


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


@pytest.mark.parametrize(
    "spread",
    [(513, 513), (1000, 1000), (300, 700), (1000, 1400), (900, 2100), (1, 4096)],
)
def test_packing_is_within_one_percent_of_best_fit_decreasing(spread):
    lengths = np.sort(np.random.default_rng(0).integers(*spread, 5000, endpoint=True))[
        ::-1
    ]
    assert pack_sum_of_squares(lengths, 4096)[
        0
    ].max() + 1 <= 1.01 * best_fit_decreasing(lengths.tolist(), 4096)


def test_merges_partially_filled_sequences_across_batches(spark):
    pieces = create_local_dataframe(
        spark,
        [(n // 2, 0, 1000) for n in range(1000)],
        "doc_id bigint, piece int, length bigint",
    )
    packed = pack_pieces(pieces, 4096, lot_pieces=130).collect()
    assert count_sequences(packed, 4096) == 250
    assert sorted((row.doc_id, row.copy) for row in packed) == [
        divmod(n, 2) for n in range(1000)
    ]


def test_pieces_round_trip_through_assembled_sequences(spark):
    pieces = token_pieces(
        with_conflicting_columns(make_dataframe(spark, make_dirty_documents())),
        100,
        1,
        tokenizer_file().as_uri(),
    )
    unpacked = Counter()
    for row in assemble_sequences(pack_pieces(pieces, 100)).collect():
        assert len(row.ids) == 4 * row.length <= 400
        ends = [*row.offsets[1:], row.length]
        unpacked.update(
            (doc_id, row.ids[4 * start : 4 * end])
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends)
        )
    assert unpacked == Counter((row.doc_id, row.ids) for row in pieces.collect())
    assert unpacked[None, b"\1\0\0\0"] == 1 and max(unpacked.values()) == 3


def test_rejects_invalid_input(spark, tmp_path):
    with pytest.raises(InputError, match="do not fit"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 65)], "doc_id bigint, piece int, length bigint"
            ),
            64,
        )
    with pytest.raises(InputError, match="no tokenizer"):
        read_tokenizer(spark, str(tmp_path / "absent.json"))
