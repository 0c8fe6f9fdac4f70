"""Compare term distributions across the sources of a language, using chi-square divergence in integer arithmetic.

A language's vocabulary is the V terms that meet a minimum document frequency. For a source with N occurrences of
these terms, a term's smoothed share is ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, and likewise for the
language as a whole. Against a reference share q, the term contributes ``floor((p - q)**2 / q)``.

Each source is a column of counts over the vocabulary, dominated by a few small values. The vocabulary is
therefore sorted by those counts and each column is run-length encoded. Two columns are compared by intersecting
their runs and weighting each contribution by the length of the intersection. The vocabulary is split into
segments of bounded size, which are encoded and compared independently.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline

from earshot.llm.batches import (
    buffer_to_texts,
    texts_to_buffer,
    to_list_array,
    split_batches,
)
from earshot.llm.corpus import decodable, null_to_empty
from earshot.operators.joins import lookup
from earshot.operators.linalg.vectors import Columns, map_chunks, split_by_run
from earshot.operators.windows import (
    number_rows,
    rank_within_group,
    top_n_per_group,
    with_group_aggregates,
)
from earshot.runtime import materialize, release

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
BATCH_BYTES = 3 << 20

# Byte lookup table: lowercase ASCII letters, map other ASCII to spaces, and leave non-ASCII bytes unchanged.
TERM_BYTES = np.array(
    [
        ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
        for byte in range(128)
    ]
    + [*range(128, 256)],
    np.uint8,
)
COUNT_SCHEMA = (
    "language bigint, term string, member int, count bigint, documents bigint"
)
SEGMENT_SCHEMA = (
    "language bigint, n_terms bigint, starts array<bigint>, counts array<bigint>"
)


@dataclass(frozen=True)
class SourceAudit:
    """Corpus term counts used by the ``pairs`` and ``terms`` reports.

    ``groups`` has one row per ``lang`` and ``source``, with a ``language`` id, the source's zero-based ``member``
    index within it, and N + V for the source (``mass``) and language (``language_mass``). ``vocabulary`` has each
    retained term's ``total`` count and its ``profile``, an array of (member, count) structs.
    """

    groups: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> "SourceAudit":
        """Count the terms in ``text`` by ``lang`` and ``source``.

        A term is a sequence of ASCII letters (lowercased) and non-ASCII characters. Nulls are treated as '',
        duplicate rows count as separate documents, and other columns are ignored. A source without terms is included
        with a uniform distribution. Each text is loaded whole and needs about 12 times its size in memory.
        """
        texts = docs.select(
            null_to_empty("lang"), null_to_empty("source"), decodable("text")
        ).toDF("lang", "source", "text")
        numbered = number_rows(
            texts.select("lang", "source").distinct(), ["lang", "source"], "place"
        )
        members = with_group_aggregates(numbered, ["lang"], language=F.min("place"))
        members = materialize(
            members.selectExpr(
                "lang", "source", "language", "int(place - language) AS member"
            )
        )

        # Each batch is pre-aggregated to one row per source and term, so frequent terms do not skew the shuffle.
        vocabulary = materialize(
            lookup(texts, members, ["lang", "source"])
            .select("language", "member", "text")
            .mapInArrow(_count_terms, COUNT_SCHEMA)
            .repartition("language", "term")
            .groupBy("language", "term", "member")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("language", "term")
            .agg(
                F.sum("count").alias("total"),
                F.sum("documents").alias("documents"),
                F.expr("sort_array(collect_list(struct(member, count))) AS profile"),
            )
            .filter(col("documents") >= min_documents)
            .drop("documents")
        )
        by_member = vocabulary.select("language", inline("profile")).groupBy(
            "language", "member"
        )
        languages = vocabulary.groupBy("language").agg(
            count("*").alias("n_terms"), F.sum("total").alias("total")
        )
        groups = materialize(
            members.join(
                by_member.agg(F.sum("count").alias("uses")),
                ["language", "member"],
                "left",
            )
            .join(languages, "language", "left")
            .fillna(0)
            .selectExpr(
                *members.columns,
                "uses + n_terms AS mass",
                "total + n_terms AS language_mass",
            )
        )
        release(members)
        return cls(groups, vocabulary)

    def segments(self) -> DataFrame:
        """Return run-length encoded vocabulary segments, each covering ``n_terms`` terms of one ``language``.

        The members' count columns are concatenated. Run i has value ``counts[i]`` and extends from ``starts[i]`` to
        the next start; the last run has value zero.
        """
        ordered = self.vocabulary.selectExpr(
            "language AS run", "profile"
        ).sortWithinPartitions("run", "profile")
        return map_chunks(ordered, _encode_segments, SEGMENT_SCHEMA)

    def pairs(self) -> DataFrame:
        """Return the pairwise source divergences within each language as ``lang, source, other, value, rank``.

        Ranked per source by descending value, with ties broken by name. An empty vocabulary gives all zeros.
        """
        masses = F.expr("sort_array(collect_list(struct(member, mass))).mass AS masses")
        languages = self.groups.groupBy("language").agg(masses)
        placeholders = languages.filter("masses[0] = 0").selectExpr(
            "language", "0L", "array(0L)", "array(0L)", "masses"
        )
        scores = (
            lookup(self.segments(), languages, ["language"], key_source=self.vocabulary)
            .union(placeholders)
            .mapInArrow(
                _compare_segments,
                "language bigint, member int, partner int, value bigint",
            )
            .groupBy("language", "member", "partner")
            .agg(F.sum("value").alias("value"))
            .join(self.groups, ["language", "member"])
            .join(
                self.groups.selectExpr(
                    "language", "member AS partner", "source AS other"
                ),
                ["language", "partner"],
            )
        )
        ranked = rank_within_group(
            scores,
            ["language", "member"],
            [desc("value"), "other"],
            at_most=self.groups.count(),
        )
        return ranked.select("lang", "source", "other", "value", "rank")

    def terms(self, top_n: int = TOP_TERMS) -> DataFrame:
        """Return each source's ``top_n`` overrepresented terms as ``lang, source, term, value, rank``.

        Ranked by descending contribution to the divergence from the language, with ties broken by term byte order.
        """
        term_counts = self.vocabulary.select(
            "language", "term", "total", inline("profile")
        )
        overrepresented = (
            lookup(
                term_counts, self.groups.drop("lang", "source"), ["language", "member"]
            )
            .withColumns(
                {
                    "p": F.expr(_share_sql("count", "mass")),
                    "q": F.expr(_share_sql("total", "language_mass")),
                }
            )
            .filter("p > q")
            .selectExpr(
                "language + member AS place", "term", "(p - q) * (p - q) DIV q AS value"
            )
        )
        ranked = top_n_per_group(
            overrepresented, ["place"], [desc("value"), "term"], top_n
        )
        source_names = self.groups.selectExpr(
            "language + member AS place", "lang", "source"
        )
        return ranked.join(source_names, "place").select(
            "lang", "source", "term", "value", "rank"
        )


def _share_sql(count_col: str, mass_col: str) -> str:
    """Build the smoothed share SQL, using slower decimal arithmetic only where scaling would overflow 64 bits."""
    bigint_sql, decimal_sql = (
        f"({expr} + 1) * {SCALE} DIV {mass_col}"
        for expr in (count_col, f"CAST({count_col} AS DECIMAL(19))")
    )
    return f"1 + IF({count_col} < {2**63 // SCALE - 1}, {bigint_sql}, {decimal_sql})"


def smoothed_shares(counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute each count's smoothed share of its mass, using Python integers to avoid overflow."""
    return (1 + (counts.astype(object) + 1) * SCALE // masses.astype(object)).astype(
        np.int64
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        data, offsets = texts_to_buffer(batch["text"])
        tokens = pc.ascii_split_whitespace(buffer_to_texts(TERM_BYTES[data], offsets))
        terms = tokens.flatten().dictionary_encode()
        n_terms = len(terms.dictionary)
        token_keys = (
            tokens.value_parent_indices().to_numpy().astype(np.int64) * n_terms
            + terms.indices.to_numpy()
        )
        doc_terms, term_counts = np.unique(token_keys, return_counts=True)

        group_ids = batch["language"].to_numpy() + batch["member"].to_numpy()
        _, first_rows, group_idx = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        group_terms, inverse = np.unique(
            group_idx[doc_terms // n_terms] * n_terms + doc_terms % n_terms,
            return_inverse=True,
        )
        rows = first_rows[group_terms // n_terms]
        columns = {
            "language": batch["language"].take(rows),
            "term": terms.dictionary.cast(pa.string()).take(group_terms % n_terms),
            "member": batch["member"].take(rows),
            "count": np.bincount(inverse, term_counts).astype(np.int64),
            "documents": np.bincount(inverse),
        }
        yield pa.record_batch(columns).filter(pc.not_equal(columns["term"], ""))


def _encode_segments(chunk: pa.Table) -> Iterator[Columns]:
    for language, terms in split_by_run(chunk).items():
        profiles = terms["profile"].combine_chunks()
        members, counts = (
            field.to_numpy().astype(np.int64) for field in profiles.flatten().flatten()
        )
        starts, counts = run_length_encode(
            members * len(terms) + profiles.value_parent_indices().to_numpy(), counts
        )
        runs = {
            "starts": to_list_array([starts], np.int64),
            "counts": to_list_array([counts], np.int64),
        }
        yield {"language": [language], "n_terms": [len(terms)]} | runs


def run_length_encode(
    indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run starts and run values of a sparse vector with ``counts`` at distinct ``indices``."""
    starts = np.unique(np.r_[0, indices, indices + 1])
    values = np.zeros(len(starts), np.int64)
    values[np.searchsorted(starts, indices)] = counts
    is_run_start = np.diff(values, prepend=-1) != 0
    return starts[is_run_start], values[is_run_start]


def _compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, n_terms, *list_fields in zip(*batch.columns, strict=True):
            starts, counts, masses = (field.values.to_numpy() for field in list_fields)
            for members, partners, values in compare_columns(
                n_terms.as_py(), starts, counts, masses
            ):
                languages = np.full(len(values), language.as_py())
                yield pa.record_batch(
                    {
                        "language": languages,
                        "member": members,
                        "partner": partners,
                        "value": values,
                    }
                )


def compare_columns(
    n_terms: int, starts: np.ndarray, counts: np.ndarray, masses: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (members, partners, values) arrays of partial sums for the pairwise divergences in one segment.

    Every intersection of two runs begins at the start of one of them, so each column in turn clips the runs of all
    others at its own next boundary. When two runs start together, the column with the lower index handles the pair.
    """
    members = np.arange(len(masses), dtype=np.int32)
    boundaries = np.union1d(starts, np.arange(len(masses) + 1) * n_terms)
    run_members, run_starts = np.divmod(boundaries[:-1], max(n_terms, 1))
    run_ends = run_starts + np.diff(boundaries)
    shares = smoothed_shares(
        counts[np.searchsorted(starts, boundaries[:-1], "right") - 1],
        masses[run_members],
    )
    member_offsets = np.searchsorted(run_members, np.arange(len(masses) + 1))

    def sum_by_member(values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(values, member_offsets[:-1])
            if n_terms
            else np.zeros(len(masses), np.int64)
        )

    for member in members:
        member_runs = slice(member_offsets[member], member_offsets[member + 1])
        overlap_idx = (
            member_runs.start
            + np.searchsorted(run_starts[member_runs], run_starts, "right")
            - 1
        )
        lengths = (np.minimum(run_ends, run_ends[overlap_idx]) - run_starts) * (
            (run_starts[overlap_idx] < run_starts) | (member < run_members)
        )
        squared_diffs, partners = (shares - shares[overlap_idx]) ** 2, np.delete(
            members, member
        )
        forward, reverse = (
            sum_by_member(squared_diffs // q * lengths)[partners]
            for q in (shares, shares[overlap_idx])
        )
        member_ids = np.full_like(partners, member)
        yield np.r_[member_ids, partners], np.r_[partners, member_ids], np.r_[
            forward, reverse
        ]
