# The rated texts in this file are synthetic test data.
import random

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import grading, jobs
from earshot.llm.batches import to_list_array
from earshot.llm.corpus import read_corpus
from earshot.runtime import create_local_dataframe
from tests.conftest import data_dir
from tests.llm.samples import (
    collect_by_id,
    make_document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    make_dirty_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows

KEYWORDS_BY_GRADE = {
    1: ["dreadful", "awful"],
    2: ["dull"],
    4: [],
    7: ["superb", "lucid"],
}


def make_ratings(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, grade int")


def make_rated_text(seed: int, grade: int) -> str:
    words = prose(seed, 80).split() + KEYWORDS_BY_GRADE[grade] * 2
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_negative_log_likelihood_and_gradient_match_reference():
    indices, values = zip(
        *(grading.text_features(prose(seed, 12).encode()) for seed in range(40))
    )
    columns = {
        "indices": to_list_array(indices, np.int32),
        "values": to_list_array(values, np.float64),
    }
    ranks = np.arange(40) % 4
    rng = np.random.default_rng(1)
    loss_fn = grading.NegativeLogLikelihood(
        pa.table({"cells": list(map(len, indices))} | columns), ranks, 0.0
    )
    params, direction = rng.normal(size=(2, grading.FEATURES + 3))
    weights, thresholds = loss_fn.model(params)
    scores = np.array([weights[idx] @ row for idx, row in zip(indices, values)])
    cdf = 1 / (1 + np.exp(scores[:, None] - thresholds))
    probabilities = np.diff(cdf, axis=1, prepend=0, append=1)[np.arange(40), ranks]
    assert loss_fn(params)[0] == pytest.approx(-np.log(probabilities).sum())
    loss_fn.penalty = 0.01
    loss_delta = (
        loss_fn(params + 1e-5 * direction)[0] - loss_fn(params - 1e-5 * direction)[0]
    )
    assert loss_delta / 2e-5 == pytest.approx(loss_fn(params)[1] @ direction, rel=1e-5)


def test_fit_matches_dense_solver():
    ranks, penalty = np.arange(60) % 4, 0.1
    texts = [
        make_rated_text(seed, list(KEYWORDS_BY_GRADE)[rank])
        for seed, rank in enumerate(ranks)
    ]
    indices, values = zip(*(grading.text_features(text.encode()) for text in texts))
    columns = {
        "indices": to_list_array(indices, np.int32),
        "values": to_list_array(values, np.float64),
    }
    loss_fn = grading.NegativeLogLikelihood(
        pa.table({"cells": list(map(len, indices))} | columns), ranks, penalty
    )
    fitted_params = grading.minimize(loss_fn, np.zeros(grading.FEATURES + 3))
    weights, thresholds = loss_fn.model(fitted_params)

    active = np.unique(np.concatenate(indices))
    features = np.array(
        [
            np.bincount(active.searchsorted(idx), row, len(active))
            for idx, row in zip(indices, values)
        ]
    )
    u, singular_values, _ = np.linalg.svd(
        (features - features.mean(axis=0)) * loss_fn.relevance[active], False
    )
    design = u * singular_values
    coefs = np.zeros(60)
    cutpoints = np.array([-1.0, 0.0, 1.0])
    for _ in range(20_000):
        cdf = np.c_[
            np.zeros(60),
            1 / (1 + np.exp((design @ coefs)[:, None] - cutpoints)),
            np.ones(60),
        ]
        lower = cdf[np.arange(60), ranks]
        upper = cdf[np.arange(60), ranks + 1]
        grad_lower = lower * (1 - lower) / (upper - lower)
        grad_upper = upper * (1 - upper) / (upper - lower)
        coefs -= 0.02 * (design.T @ (grad_upper - grad_lower) + penalty * coefs)
        cutpoints -= 0.02 * (
            np.bincount(ranks, grad_lower)[1:] - np.bincount(ranks, grad_upper)[:-1]
        )

    min_loss = penalty / 2 * coefs @ coefs - np.log(upper - lower).sum()
    assert loss_fn(fitted_params)[0] == pytest.approx(min_loss, rel=0.002)
    actual_cdf = 1 / (1 + np.exp((features @ weights[active])[:, None] - thresholds))
    assert actual_cdf == pytest.approx(cdf[:, 1:-1], abs=0.02)


def test_predicts_grades_of_held_out_texts(spark):
    grades = {doc_id: list(KEYWORDS_BY_GRADE)[doc_id % 4] for doc_id in range(600)}
    docs = make_dataframe(
        spark,
        [
            make_document(doc_id, make_rated_text(doc_id, grade))
            for doc_id, grade in grades.items()
        ],
    )
    model = grading.fit_ordinal_model(
        docs, make_ratings(spark, list(grades.items())[:400]), max_examples=300
    )
    assert model.grades == [1, 2, 4, 7] and model.thresholds == sorted(model.thresholds)
    held_out = collect_by_id(model.grade(docs.filter("doc_id >= 400"), wanted=4))
    assert (
        np.mean(
            [
                abs(row.expected_grade - grades[doc_id])
                for doc_id, row in held_out.items()
            ]
        )
        < 0.1
    )
    assert all(
        row.kept == (row.tail_probability >= 0.5) == (grades[doc_id] >= 4)
        for doc_id, row in held_out.items()
    )


def test_generalizes_to_unseen_keyword_variants(spark):
    def make_text(doc_id: int) -> str:
        variants = (
            [f"dreadful{doc_id}x{suffix}" for suffix in range(3)] if doc_id % 2 else []
        )
        return " ".join(
            [
                prose(doc_id, 80),
                *variants,
                *(f"{doc_id}x{suffix}" for suffix in range(3 - len(variants))),
            ]
        )

    docs = make_dataframe(
        spark, [make_document(doc_id, make_text(doc_id)) for doc_id in range(300)]
    )
    model = grading.fit_ordinal_model(
        docs, make_ratings(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    )
    unseen = [
        make_document(0, f"{prose(0, 80)} dreadfully dreadfulness dreadfuls"),
        make_document(1, prose(1, 80)),
    ]
    graded = collect_by_id(model.grade(make_dataframe(spark, unseen), wanted=1))
    assert not graded[0].kept and graded[1].kept


def test_keep_rates_on_held_out_sample_documents(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    labels = jobs.add_grade_column(read_corpus(spark, medium_dir, "labels"))
    model = grading.fit_ordinal_model(docs, labels.filter("doc_id % 4 > 0"))
    held_out = model.grade(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), jobs.CLEAN
    ).collect()
    rates = [
        np.mean([row.kept for row in held_out if row.grade == grade])
        for grade in model.grades
    ]
    assert (
        rates[jobs.JUNK] <= 0.1
        and rates[jobs.TOXIC] < rates[jobs.CLEAN]
        and rates[jobs.CLEAN] >= 0.95
    )


def test_job_grades_all_documents_and_rejects_held_out_junk_and_toxic_documents(
    spark, tmp_path
):
    documents, labels = (
        read_rows(data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    input_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[label for label in labels if label[0] % 4],
    )
    graded = collect_by_id(jobs.quality_grades(spark, input_dir))
    assert graded.keys() == {row[0] for row in documents}
    held_out = [
        (graded[doc_id].kept, good, toxic)
        for doc_id, good, toxic in labels
        if doc_id % 4 == 0
    ]
    assert (
        np.mean([kept for kept, good, toxic in held_out if good and not toxic]) >= 0.98
    )
    assert np.mean([kept for kept, good, toxic in held_out if good and toxic]) <= 0.15
    assert np.mean([kept for kept, good, _ in held_out if not good]) <= 0.05


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = make_edge_case_documents() + make_dirty_documents()
    docs = with_conflicting_columns(make_dataframe(spark, rows))
    ratings = [(row[0], int(len(row[1] or "") > 300)) for row in rows] + [
        (1, 5),
        (2, None),
        (None, 9),
        (12345, 9),
    ]
    model = grading.fit_ordinal_model(docs, make_ratings(spark, ratings))
    graded = model.grade(docs, 1).collect()
    assert model.grades == [0, 1] and len(graded) == len(rows)
    assert len({(row.text or "", row.score) for row in graded}) == len(
        {row.text or "" for row in graded}
    )
    assert all(0 <= row.tail_probability <= 1 and row.key == "extra" for row in graded)


@pytest.mark.parametrize(
    "rated, cells, expected",
    [
        ([], 1000, (None, None, True)),
        ([(1, 0)], 1000, (0, 0, False)),
        ([(1, 0), (2, 3)], 1, (None, None, True)),
    ],
)
def test_handles_insufficient_training_data(spark, rated, cells, expected):
    docs = make_dataframe(spark, make_dirty_documents())
    model = grading.fit_ordinal_model(docs, make_ratings(spark, rated), max_cells=cells)
    assert {row[-3:] for row in model.grade(docs, 2).collect()} == {expected}
