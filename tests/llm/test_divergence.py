# All texts in this file are synthetic test data.
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from earshot.llm import divergence, jobs, jobs_sql
from earshot.llm.divergence import SourceAudit
from earshot.operators.linalg import vectors
from earshot.runtime import create_local_dataframe
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support import tables
from tests.support.compare import assert_same_table

GROUP_SCHEMA = "lang string, source string, language long, member int, mass long, language_mass long"
TERM_SCHEMA = "language long, term string, total long, profile array<struct<member: int, count: long>>"


def smooth_counts(counts: list[int]) -> list[int]:
    smoothed_total = sum(counts) + len(counts)
    return [1 + 10**9 * (count + 1) // smoothed_total for count in counts]


def chi_square(observed: list[int], expected: list[int]) -> int:
    return sum((p - q) ** 2 // q for p, q in zip(observed, expected, strict=True))


def compute_reference_divergence(rows: list[tuple], top_k: int) -> tuple[list, list]:
    """Compute the expected source-pair and term reports of an audit from dense count vectors."""
    tokenized_docs = defaultdict(lambda: defaultdict(list))
    for _, text, lang, source, _ in rows:
        lowered = (text or "").encode().lower().decode()
        tokenized_docs[lang or ""][source or ""].append(
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        )

    def rank_items(scores: dict) -> list[tuple]:
        ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (lang, source, item, scores[item], rank)
            for rank, item in enumerate(ranked, 1)
        ]

    pairs, terms = [], []
    for lang, sources in tokenized_docs.items():
        doc_freq = Counter(
            term for docs in sources.values() for doc in docs for term in set(doc)
        )
        vocabulary = [term for term in doc_freq if doc_freq[term] >= 3]
        counts = {
            source: Counter(term for doc in docs for term in doc)
            for source, docs in sources.items()
        }
        dists = {
            source: smooth_counts([freq[term] for term in vocabulary])
            for source, freq in counts.items()
        }
        overall = smooth_counts(
            [sum(freq[term] for freq in counts.values()) for term in vocabulary]
        )
        for source, dist in dists.items():
            pairs += rank_items(
                {
                    other: chi_square(dist, ref)
                    for other, ref in dists.items()
                    if other != source
                }
            )
            probs = zip(vocabulary, dist, overall, strict=True)
            terms += rank_items(
                {
                    t: (p - q) ** 2 // q
                    for t, p, q in probs
                    if p > q and counts[source][t]
                }
            )[:top_k]
    return sorted(pairs), sorted(terms)


def make_mixed_documents() -> list[tuple]:
    no_vocab = [
        make_document(1, None, "xx", "a"),
        make_document(2, "12 !", "xx", "b"),
        make_document(3, "once", "xx", ""),
    ]
    tied = [
        make_document(4, "Éa ÉA éa ￿ 😀 tie", "yy", source)
        for source in ("😀", "￿", "z", "z")
    ]
    return (
        make_edge_case_documents()
        + make_dirty_documents()
        + no_vocab
        + tied
        + [make_document(5, "", "yy", None), make_document(6, "a", "zz")]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.sampled_from([0, 0, 1, 2, 10**13]),
    )
)
def test_run_length_encoded_chi_square_matches_dense_sum(columns):
    indices = np.flatnonzero(columns)
    runs = divergence.run_length_encode(indices, columns.ravel()[indices])
    actual = np.zeros((len(columns), len(columns)), np.int64)
    for left_ids, right_ids, values in divergence.compare_columns(
        columns.shape[1], *runs, (columns + 1).sum(axis=1)
    ):
        actual[left_ids, right_ids] += values
    dists = [smooth_counts(column) for column in columns.tolist()]
    assert actual.tolist() == [[chi_square(p, q) for q in dists] for p in dists]


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(jobs_sql.SOURCE_DIVERGENCE_SQL))
    assert_same_table(jobs.source_divergence(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "limits",
    [{}, tables.TIGHT_LIMITS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}],
)
def test_audit_matches_reference_on_edge_cases(spark, monkeypatch, limits):
    monkeypatch.setattr(vectors, "CHUNK_ROWS", 20)
    with tables.settings(spark, limits):
        audit = SourceAudit.of(
            with_conflicting_columns(make_dataframe(spark, make_mixed_documents()))
        )
        actual = [
            sorted(map(tuple, report.collect()))
            for report in (audit.pairs(), audit.terms(12))
        ]
    assert tuple(actual) == compute_reference_divergence(make_mixed_documents(), 12)
    assert ("xx", "a", "", 0, 1) in actual[0]


def test_sorted_vocabulary_compresses_counts_into_few_runs(spark):
    docs = [
        make_document(doc_id, prose(doc_id, 3000), source="abc"[doc_id % 3])
        for doc_id in range(30)
    ]
    audit = SourceAudit.of(make_dataframe(spark, docs), min_documents=1)
    n_runs = audit.segments().selectExpr("sum(size(starts))").first()[0]
    assert n_runs < audit.vocabulary.selectExpr("sum(size(profile))").first()[0] / 8


def test_very_large_counts_are_scaled_exactly(spark):
    counts = {"a": [3 * 10**12, 5], "b": [10**12, 10**12]}
    groups = [
        ("en", source, 1, member, sum(counts[source]) + 2, 5 * 10**12 + 7)
        for member, source in enumerate("ab")
    ]
    terms = [
        (1, term, a + b, [(0, a), (1, b)])
        for term, a, b in zip("xy", *counts.values(), strict=True)
    ]
    audit = SourceAudit(
        create_local_dataframe(spark, groups, GROUP_SCHEMA),
        create_local_dataframe(spark, terms, TERM_SCHEMA),
    )
    a, b, overall = (
        smooth_counts(column)
        for column in (*counts.values(), [row[2] for row in terms])
    )
    assert {row.source: row.value for row in audit.pairs().collect()} == {
        "a": chi_square(a, b),
        "b": chi_square(b, a),
    }
    expected = {
        "x": chi_square(a[:1], overall[:1]),
        "y": chi_square(b[1:], overall[1:]),
    }
    assert {row.term: row.value for row in audit.terms().collect()} == expected
