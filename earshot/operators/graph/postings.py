"""An inverted index that compares sparse unit vectors only if their cosine similarity can reach a lower bound.

With terms ordered from rare to common, the cosine of two vectors whose rarest shared term is t is at most the product
of the norms of their *suffixes* starting at t. For each term, only the suffixes are multiplied. This gives the exact
cosine at a pair's rarest shared term and an underestimate at the others, since all weights are non-negative.

In column names, ``seekers`` are query vectors, ``holders`` are indexed vectors, ``reach`` is the suffix norm and
``floor`` is a query's similarity lower bound.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from earshot.limits import BLOCK_ROWS
from earshot.operators.graph.arcs import ARC_SCHEMA, Arcs, arc_columns
from earshot.operators.joins import lookup
from earshot.operators.linalg.blocks import SparseRows, inner_products
from earshot.operators.linalg.vectors import (
    VECTOR_COLUMNS,
    Columns,
    Vectors,
    arrow_to_block,
    columns_except,
    block_to_columns,
    schema_ddl,
    map_chunks,
)
from earshot.runtime import checkpoint, task_count

NORM_BANDS = 16
# Hot terms in the same round differ by at most this factor in their number of indexed vectors.
ROUND_GROWTH = 8
TILE_KEYS = ("term", "seeker_part", "holder_part")
# The three highest-weighted terms of a vector, used as a sort key to keep similar vectors together.
TOP_TERMS_SQL = "slice(sort_array(arrays_zip(values, indices), false).indices, 1, 3)"

Side = dict[str, np.ndarray]


def term_frequency(vectors: Vectors) -> np.ndarray:
    """Return the number of vectors containing each term (its document frequency)."""
    return next(
        vectors.sum(
            lambda block: [np.bincount(block.indices, minlength=block.shape[1])],
            [(vectors.width,)],
        )
    )


@dataclass(frozen=True)
class Postings:
    """Posting lists for the query side and the indexed side of a similarity search.

    ``rows`` has an indexed posting per vector and term, plus a query posting (``seeks``) where the suffix norm is at
    least the vector's lower bound. ``band`` buckets an indexed posting by its suffix norm, and a query posting by the
    minimum suffix norm it requires of a match. ``layout`` has counts and running totals per term and band, accumulated
    in ascending band order for queries and in descending order for indexed postings.
    """

    rows: DataFrame
    layout: DataFrame
    frequency: np.ndarray
    carried: list[str]

    @classmethod
    def of(cls, vectors: DataFrame, frequency: np.ndarray) -> "Postings":
        """Build postings from unit vectors.

        Each vector has an ``id``, a ``floor`` if it is a query, and a ``holds`` flag for whether to index it.
        Any other numeric columns are passed through.
        """
        width = len(frequency)
        frequency_rank = np.argsort(np.argsort(frequency, kind="stable"))

        def add_suffix_norms(chunk: pa.Table) -> Iterator[Columns]:
            block = arrow_to_block(chunk, width)
            block = SparseRows.from_cells(
                block.rows, frequency_rank[block.indices], block.values, block.shape
            )
            squares = block.values**2
            prefix_sums = np.cumsum(squares) - squares
            # The epsilon covers the floating-point error of a cumulative sum over the whole chunk.
            suffix_norms = np.sqrt(
                1 + 1e-7 - (prefix_sums - prefix_sums[block.starts[block.rows]])
            )
            norms_column = block_to_columns(block.with_values(suffix_norms))["values"]
            yield columns_except(chunk) | block_to_columns(block) | {
                "reaches": norms_column
            }

        band_sql = f"least(int({NORM_BANDS} * IF(seeks, greatest(floor, 0) / reach, reach)), {NORM_BANDS - 1})"
        rows = (
            checkpoint(
                map_chunks(
                    vectors,
                    add_suffix_norms,
                    f"{schema_ddl(vectors)}, reaches array<double>",
                )
            )
            .selectExpr(*vectors.columns, "posexplode(reaches) AS (place, reach)")
            .selectExpr(
                "*", "indices[place] AS term", "explode(array(false, true)) AS seeks"
            )
            .filter("IF(seeks, floor <= reach, holds)")
            .withColumn("band", expr(band_sql))
        )
        counts = expr("count_if(seeks) AS seekers"), expr(
            "count_if(NOT seeks) AS holders"
        )
        running_totals = (
            "sum(seekers) OVER (PARTITION BY term ORDER BY band) AS seekers_so_far",
            "sum(holders) OVER (PARTITION BY term ORDER BY band DESC) AS holders_so_far",
        )
        layout = checkpoint(
            rows.groupBy("term", "band").agg(*counts).selectExpr("*", *running_totals)
        )
        return cls(
            rows, layout, frequency, vectors.drop("holds", *VECTOR_COLUMNS).columns
        )

    def crowded_terms(self) -> list[list[int]]:
        """Return the hot terms, grouped into rounds from rare to common.

        A term is hot when more than one block of queries can match more than one block of indexed vectors.
        """
        block_size = BLOCK_ROWS.of(self.rows)
        rounds = defaultdict(list)
        hot_bands = self.layout.filter(
            f"least(seekers_so_far, holders_so_far) > {block_size}"
        )
        for term, n_indexed in dict(
            sorted(hot_bands.select("term", "holders_so_far").collect())
        ).items():
            rounds[int(math.log(n_indexed / block_size, ROUND_GROWTH))].append(term)
        return [rounds[round_index] for round_index in sorted(rounds)]

    def under(self, terms: list[int]) -> "Postings":
        return replace(self, layout=self.layout.filter(col("term").isin(terms)))

    def without(self, terms: list[int]) -> "Postings":
        return replace(self, layout=self.layout.filter(~col("term").isin(terms)))

    def tails(self) -> DataFrame:
        """Return the postings that have candidate matches (``partners``), with each vector sliced to its suffix."""
        with_layout = lookup(
            self.rows,
            self.layout,
            ["term", "band"],
            dimension_rows=len(self.frequency) * NORM_BANDS,
        )
        candidates = with_layout.selectExpr(
            "*", "IF(seeks, holders_so_far, seekers_so_far) AS partners"
        ).filter("partners > 0")
        return candidates.withColumns(
            {
                name: expr(f"slice({name}, place + 1, size({name}))")
                for name in VECTOR_COLUMNS
            }
        )

    def meet(self, select_arcs: Callable[[np.ndarray, Side, Side], Arcs]) -> DataFrame:
        """Compare query postings with indexed postings and return the arcs chosen by ``select_arcs``.

        Both sides are split into blocks, and only block pairs that can match form a tile. Each posting is copied about
        once unless its term is hot. ``select_arcs`` receives a tile's inner products and the columns of both sides.
        """
        width = len(self.frequency)
        passthrough_columns = self.carried
        block_size = BLOCK_ROWS.of(self.rows)

        def compare_tiles(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by([(key, "ascending") for key in (*TILE_KEYS, "seeks")])
            block = arrow_to_block(batch, width)
            columns = {name: batch[name].to_numpy() for name in passthrough_columns}
            tiles = np.column_stack([batch[key].to_numpy() for key in TILE_KEYS])
            boundaries = np.flatnonzero(
                np.r_[True, (tiles[1:] != tiles[:-1]).any(axis=1), True]
            )
            indexed_counts = np.add.reduceat(
                ~batch["seeks"].to_numpy(), boundaries[:-1], dtype=int
            )
            arc_batches = []
            for start, split, stop in zip(
                boundaries[:-1],
                boundaries[:-1] + indexed_counts,
                boundaries[1:],
                strict=True,
            ):
                indexed_rows, query_rows = slice(start, split), slice(split, stop)
                if start < split < stop:
                    sides = (
                        {name: column[rows] for name, column in columns.items()}
                        for rows in (query_rows, indexed_rows)
                    )
                    arc_batches.append(
                        select_arcs(
                            inner_products(block[query_rows], block[indexed_rows]),
                            *sides,
                        )
                    )
            return pa.table(arc_columns(arc_batches))

        max_rows = 2 * float(self.frequency.sum())
        n_tasks = task_count(self.rows, max_rows, least=10_000, most=2_000_000)
        n_batches = n_tasks * math.ceil(max(max_rows, 1) / n_tasks / 100_000)
        position_sql = "IF(seeks, seekers_so_far, holders_so_far) - 1 - pmod(xxhash64(id), IF(seeks, seekers, holders))"
        part_exprs = (
            "IF(seeks, own, other) AS seeker_part",
            "IF(seeks, other, own) AS holder_part",
        )
        return (
            self.tails()
            .withColumn("own", expr(f"({position_sql}) DIV {block_size}"))
            .withColumn(
                "other", expr(f"explode(sequence(0L, (partners - 1) DIV {block_size}))")
            )
            .selectExpr(
                "term", *part_exprs, "seeks", *passthrough_columns, *VECTOR_COLUMNS
            )
            .withColumn("pack", pmod(xxhash64(*TILE_KEYS), lit(n_batches)).cast("int"))
            .repartitionById(n_tasks, "pack")
            .groupBy("pack")
            .applyInArrow(compare_tiles, ARC_SCHEMA)
        )
