# The low-quality texts in this file are synthetic test data.
import random

import numpy as np
import pytest

from earshot.llm import jobs, robust
from earshot.llm.quality_rules import drop_outliers, evaluate_documents
from earshot.llm.text_statistics import text_statistics
from earshot.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_document,
    make_dataframe,
    prose,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def test_base_statistics_match_brute_force_and_verdicts_match_labels(
    spark, corpus_dir, capsys
):
    verdicts = jobs.quality_verdicts(spark, corpus_dir)
    rows_by_id = collect_by_id(verdicts)
    labels = {doc_id: label for doc_id, label, _ in read_rows(corpus_dir, "labels")}
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        row = rows_by_id.pop(doc_id)
        assert row[1:7] == brute_force.compute_base_statistics(text)
        assert row.kept is (not row.base_failed and bool(labels.get(doc_id, row.kept)))
    verdicts.explain()
    assert not rows_by_id and "Python" not in capsys.readouterr().out


def test_repetition_counts_are_exact_despite_hash_collisions(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "\n"], k=rng.randrange(25)))
        for _ in range(200)
    ]
    texts.append(" ".join(map(str, range(300_000))))
    counts = (
        make_dataframe(spark, [make_document(0, text) for text in texts])
        .select(text_statistics("text").alias("n"))
        .collect()
    )
    expected = [brute_force.compute_base_statistics(text)[3:5] for text in texts]
    assert [
        (stats.n_dup_lines, stats.n_repeat_words) for (stats,) in counts
    ] == expected


def test_chi_square_quantiles_match_reference_values():
    actual = [
        robust.chi_square_quantile(*args)
        for args in ((0.5, 6), (0.975, 2), (0.9999, 6), (0.95, 1))
    ]
    assert actual == pytest.approx([5.348, 7.378, 27.856, 3.841], abs=0.002)


def test_estimates_are_robust_to_one_third_outliers(spark, tight_limits):
    rng, rows = np.random.default_rng(1), []
    true_params = {1: ([0, 0], [[1, 0.8], [0.8, 1]]), 2: ([9, -5], [[4, 0], [0, 0.25]])}
    for scope, (center, covariance) in true_params.items():
        points = [
            *rng.multivariate_normal(center, covariance, 2000),
            *rng.normal([6, -12], 1, (1000, 2)),
        ]
        rows += [(scope, point.tolist()) for point in points]
    df = create_local_dataframe(
        spark, rows + [(3, [1.0, 2.0])] * 5, "scope bigint, point array<double>"
    )
    estimates = collect_by_id(robust.robust_estimates(df, [0.01, 0.01]))
    for scope, (center, covariance) in true_params.items():
        assert estimates[scope].center == pytest.approx(center, abs=0.12)
        assert np.reshape(
            estimates[scope].precision, (2, 2)
        ) @ covariance == pytest.approx(np.eye(2), abs=0.2)
    assert estimates[3].center == [1, 2] and estimates[3].precision == pytest.approx(
        [1e4, 0, 0, 1e4], abs=1e-3
    )


def reference_mcd_distances(points: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return Mahalanobis distances for 6-D points from a sort-based reweighted MCD fit with random restarts."""

    def fit(support: np.ndarray, consistency_factor: float) -> tuple[float, np.ndarray]:
        covariance = consistency_factor * np.cov(
            points[support].T, bias=True
        ) + np.diag(ridge)
        centered = points - points[support].mean(axis=0)
        return np.linalg.det(covariance), np.einsum(
            "ij,ji->i", centered, np.linalg.solve(covariance, centered.T)
        )

    # Consistency factors for the central 50% and 97.5% of a normal distribution, and the 97.5% chi-square cutoff.
    raw_factor = 1.7845
    reweighted_factor = 1.0493
    cutoff = 14.449
    rng, estimates = np.random.default_rng(0), []
    for _ in range(50):
        estimate = fit(rng.choice(len(points), 7, replace=False), 1)
        for _ in range(20):
            estimate = fit(estimate[1].argsort()[: (len(points) + 7) // 2], raw_factor)
        estimates.append(estimate)
    return (
        fit(
            min(estimates, key=lambda estimate: estimate[0])[1] <= cutoff,
            reweighted_factor,
        )[1]
        ** 0.5
    )


def test_distances_match_reference_mcd_and_detect_correlation_outlier(spark):
    def make_text(seed: int, uppercase_level: float, numeric_level: float) -> str:
        rng = random.Random(seed)
        transforms = [str.upper, lambda word: str(rng.randrange(10 ** len(word))), str]
        weights = [uppercase_level**2, numeric_level**2]
        words = prose(seed, 1500).split(" ")
        return " ".join(
            rng.choices(transforms, [*weights, 1 - sum(weights)])[0](word)
            for word in words
        )

    # Uppercase and digit ratios are correlated, except in the last text, where each is still in range on its own.
    levels = np.random.default_rng(1).normal(0.38, 0.1, 200).clip(0.05, 0.7)
    texts = [
        *(make_text(seed, level, level) for seed, level in enumerate(levels)),
        make_text(200, 0.53, 0.2),
    ]
    docs = make_dataframe(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    stats = evaluate_documents(docs).drop("key").toPandas().sort_values("doc_id")
    ratios = [
        stats[name] / stats.word_chars
        for name in ("n_symbols", "n_capitals", "n_non_letters")
    ]
    ratios += [stats.n_dup_lines / stats.n_lines, stats.n_repeat_words / stats.n_words]
    points = np.column_stack(
        [np.log(stats.word_chars / stats.n_words), *np.sqrt(ratios)]
    )
    sampling_variance = np.column_stack(
        [
            1 / stats.n_words,
            *[0.25 / stats.n_words] * 3,
            0.25 / stats.n_lines,
            1.5 / stats.n_words,
        ]
    )

    expected = reference_mcd_distances(
        points, sampling_variance.mean(axis=0) + sampling_variance.std(axis=0)
    )
    assert stats.distance.to_numpy() == pytest.approx(expected, rel=0.05, abs=0.05)
    assert (points[:-1].min(axis=0) <= points[-1]).all() and (
        points[-1] <= points[:-1].max(axis=0)
    ).all()
    assert list(stats.doc_id[~stats.kept]) == [200]


def test_detects_outliers_per_language_and_source(spark):
    def make_table_row(seed: int) -> str:
        return " | ".join(prose(seed, 80).split())

    inliers = [make_document(n, prose(n, 60 + 9 * n)) for n in range(90)] + [
        make_document(90, prose(90, 30_000))
    ]
    inliers += [
        make_document(100 + n, make_table_row(n), source="tables") for n in range(30)
    ]
    inliers += [
        make_document(200 + n, prose(n, 80).upper(), lang=None, source=None)
        for n in range(30)
    ]
    inliers += [
        make_document(300, prose(300, 80), source="tiny"),
        make_document(301, prose(301, 80), lang="rare"),
    ]
    outliers = [
        make_document(400, prose(400, 80).upper()),
        make_document(401, prose(401, 80).replace(" ", "### "), source="tiny"),
    ]
    outliers += [make_document(402, make_table_row(402), lang="rare")] + [
        make_document(500 + n, make_table_row(0)) for n in range(200)
    ]
    verdicts = collect_by_id(
        evaluate_documents(make_dataframe(spark, inliers + outliers))
    )
    assert not any(row.base_failed for row in verdicts.values())
    assert {doc_id for doc_id, row in verdicts.items() if row.kept} == {
        row[0] for row in inliers
    }


def test_drop_outliers_filters_by_text_regardless_of_doc_id(spark):
    docs = with_conflicting_columns(
        make_dataframe(
            spark,
            [
                *make_dirty_documents(),
                make_document(1, "too short"),
                make_document(None, "spam " * 90),
            ],
        )
    )
    filtered = drop_outliers(docs)
    assert filtered.columns == docs.columns
    assert sorted((row[:5] for row in filtered.collect()), key=repr) == sorted(
        make_dirty_documents()[:-1], key=repr
    )
