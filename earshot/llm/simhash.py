"""Group near-duplicate documents by SimHash (Charikar, 2002), using exact tiled comparison of fingerprints.

Distinct fingerprints are bucketed into tiles by population count (popcount), and tile pairs are compared with
XOR and popcount in NumPy. Flipping a bit changes the popcount by one, so tile pairs whose popcounts
differ by more than the Hamming radius cannot contain a match and are never generated.

A single popcount over all 64 bits prunes only two thirds of the pairs. Bits are therefore counted in several
segments, whose differences add up, and larger corpora use more segments. This keeps the number of fingerprints
with equal popcounts close to the tile size. The segment count affects performance only, never the matches.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from earshot.llm.batches import iter_values
from earshot.llm.corpus import row_key, unwrap_rows, to_utf8, wrap_rows
from earshot.operators.graph.components import connected_components
from earshot.operators.joins import salted_join
from earshot.operators.linalg.blocks import smallest_linked
from earshot.runtime import materialize, release, get_shuffle_partitions

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

TILE_ROWS = 2048
# Rows of one tile compared against the other at a time, so that the XOR results fit in the CPU cache.
STRIP_ROWS = 64
# Shingles processed per batch, small enough for the per-bit counts to fit in 16 bits.
SHINGLE_BATCH_SIZE = 1 << 15
# Approximate cost of shuffling a fingerprint to another tile, measured in comparisons.
SHUFFLE_COST = 1024


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint in which each bit is set if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased and repeated shingles count every time. A text with too few words forms one shingle,
    and a null or blank text gets 0. Each text is processed whole, so a task needs memory for all its shingles.
    """

    @arrow_udf("bigint")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(doc.lower().split(), shingle_words)
                for doc in iter_values(texts)
            ],
            pa.int64(),
        )

    return simhash_texts(to_utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of a DataFrame with ``doc_id`` and ``text``.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is labeled with its
    smallest id, or null if it has no ids. Texts without words share the fingerprint 0, which is matched
    like any other. Duplicate rows are preserved; other columns are ignored.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, radius, tile_rows
    )
    labeled = salted_join(fingerprints, representatives, ["fingerprint"])
    return labeled.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to the one row with the smallest id, keeping all columns.

    Ties on id are broken by a hash of the text.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, radius, tile_rows
    )
    release(fingerprints)
    # Use a string join key: stored and computed structs differ in nullability, and that cast would reshuffle the texts.
    representative_keys = representatives.select(
        col("leader").cast("string").alias("key")
    ).distinct()
    distinct_rows = wrap_rows(docs, key=row_key("text").cast("string")).dropDuplicates(
        ["key"]
    )
    return unwrap_rows(distinct_rows.join(representative_keys, "key"))


def build_hamming_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    num_segments: int | None = None,
) -> DataFrame:
    """Return sparse ``src, dst`` edges with the same connectivity as all distinct fingerprint pairs within ``radius``."""
    widths = _segment_widths(
        num_segments or _choose_segment_count(fingerprints.count(), radius)
    )
    # A cell holds the fingerprints with equal popcounts in every segment; its id encodes them as mixed-radix digits.
    strides = [
        math.prod(width + 1 for width in widths[:segment])
        for segment in range(len(widths))
    ]
    weighted_popcounts = (
        bit_count(
            shiftrightunsigned(shiftleft("fingerprint", 64 - end), 64 - width)
        ).cast("bigint")
        * stride
        for width, end, stride in zip(widths, accumulate(widths), strides)
    )
    bucketed = fingerprints.select("fingerprint", sum(weighted_popcounts).alias("cell"))
    cells = materialize(
        bucketed.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("parts"))
    )
    tiles = materialize(
        salted_join(bucketed, cells, ["cell"])
        .groupBy("cell", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )
    pairs = (
        tiles.select(
            "cell",
            "part",
            explode(lit(_neighbor_cell_offsets(strides, radius))).alias("step"),
        )
        .withColumn("other_cell", col("cell") + col("step"))
        .join(cells.toDF("other_cell", "parts"), "other_cell")
        .selectExpr(
            "cell",
            "part",
            "other_cell",
            "explode(sequence(IF(step = 0, part, 0), parts - 1)) AS other_part",
        )
        .join(tiles, ["cell", "part"])
        .repartition(get_shuffle_partitions(tiles), "other_cell", "other_part")
        .join(
            tiles.toDF("other_cell", "other_part", "other_tile"),
            ["other_cell", "other_part"],
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [tile.values.to_numpy().view(np.uint64) for tile in column]
                for column in batch.columns
            ]
            edges = np.hstack(
                [_spanning_edges(left, right, radius) for left, right in zip(*sides)]
            ).view(np.int64)
            yield pa.record_batch({"src": edges[0], "dst": edges[1]})

    edges = materialize(
        pairs.select("tile", "other_tile").mapInArrow(
            compare_tiles, "src bigint, dst bigint"
        )
    )
    release(cells, tiles)
    return edges


def _find_representatives(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, fingerprint`` per row, and ``fingerprint, leader`` where ``leader`` is the component's smallest key."""
    fingerprints = materialize(
        docs.select(
            row_key("text").alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    # Exact duplicates share a fingerprint, so they collapse to a single row from here on.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = build_hamming_edges(distinct, radius, tile_rows)
    components = connected_components(
        edges, edges.select(explode(array("src", "dst")).alias("node_id")).distinct()
    )
    members = materialize(
        components.withColumnRenamed("node_id", "fingerprint").join(
            distinct, "fingerprint"
        )
    )
    release(edges)
    labeled = salted_join(
        members,
        members.groupBy("island_id").agg(F.min("first").alias("leader")),
        ["island_id"],
    )
    representatives = distinct.join(
        labeled.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return fingerprints, representatives.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_widths(num_segments: int) -> list[int]:
    return [(64 + segment) // num_segments for segment in range(num_segments)]


def _choose_segment_count(num_fingerprints: int, radius: int) -> int:
    """Return the segment count with the lowest estimated cost. More segments mean smaller cells but more neighbors."""

    def estimate_cost(num_segments: int) -> float:
        num_neighbors = sum(
            2**k * math.comb(num_segments, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        same_cell_prob = math.prod(
            math.comb(2 * width, width) / 4**width
            for width in _segment_widths(num_segments)
        )
        return num_neighbors * (SHUFFLE_COST + num_fingerprints * same_cell_prob)

    return min(range(1, 33), key=estimate_cost)


def _neighbor_cell_offsets(strides: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping up to ``radius`` bits."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _spanning_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N edge array connecting all matches between two tiles, with at most one out-edge per fingerprint."""
    pairs = [np.empty((2, 0), np.uint64)]
    for start in range(0, len(left), STRIP_ROWS):
        within_radius = (
            np.bitwise_count(left[start : start + STRIP_ROWS, None] ^ right) <= radius
        )
        if within_radius.any():
            rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
            pairs.append(np.stack([left[start + rows], right[columns]]))
    if len(pairs) == 1:
        return pairs[0]
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    roots = nodes[smallest_linked(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])
