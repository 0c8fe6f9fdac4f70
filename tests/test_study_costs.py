"""Tests for limits on how often a study shuffles its entries."""

import pytest

from earshot.limits import BROADCAST_BYTES
from earshot.operators.recommend import baskets
from earshot.runtime import create_local_dataframe
from tests.support.tables import settings

NO_BROADCASTS = {BROADCAST_BYTES.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
NAMES = [None, "", "lonely", "Walk0 Mix0", *(f"walk{i % 2} mix{i}" for i in range(12))]


@pytest.mark.parametrize(
    ("min_users", "drawn"), [(1, {0, 1, 2}), (4, {1, 2}), (6, set())]
)
def test_build_baskets_skips_clusters_below_min_users(spark, min_users, drawn):
    rows = [
        (c, f"u{user}", f"t{track}")
        for c in range(3)
        for user in range(3 + c)
        for track in range(3)
    ]
    labelled_df = create_local_dataframe(
        spark, rows, "cluster_id bigint, user_id string, trackname string"
    )
    assert {
        row.cluster_id
        for row in baskets._build_baskets(labelled_df, True, 1, min_users).collect()
    } == drawn
