"""Check the disk usage of k-means initialization."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from earshot.operators.clustering import kmeans
from tests.support.tables import dense_vectors


def test_seeding_finds_small_cluster_without_rewriting_vectors(spark, monkeypatch):
    labels = np.repeat([0, 1, 2], [600, 397, 3])
    vectors = dense_vectors(
        spark,
        100 * np.eye(3, 8)[labels] + np.random.default_rng(0).normal(size=(1000, 8)),
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_, **__: pytest.fail("A table was written.")
    )
    assert sorted(kmeans.fit(vectors, 3).sizes) == [3, 397, 600]
