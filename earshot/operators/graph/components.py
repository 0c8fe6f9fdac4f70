"""Connected components by iterative graph contraction.

Each task finds the local components of its edge partition, every node is mapped to a leader it is connected
to, and the edges between leaders feed the next iteration. Leaders are chosen by hash, so even a long chain
shrinks by a constant factor per iteration, regardless of its diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, min_by

from earshot.limits import TASK_ARCS
from earshot.operators.graph.edges import join_node_attributes
from earshot.operators.joins import lookup
from earshot.operators.linalg.blocks import smallest_linked
from earshot.operators.windows import with_group_aggregates
from earshot.runtime import materialize, release, task_count


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's component as ``node_id, island_id, island_size``, identified by its minimum node id."""
    labels = materialize(nodes.selectExpr("node_id", "node_id AS label"))
    n_nodes = labels.count()
    max_task_edges = TASK_ARCS.of(edges)
    remaining = edges.select("src", "dst")
    mappings = []
    while n_edges := remaining.count():
        n_tasks = task_count(
            edges, n_edges, least=max_task_edges / 16, most=max_task_edges
        )
        mappings.append(
            materialize(_assign_leaders(remaining, n_tasks, draw=len(mappings)))
        )
        if n_tasks == 1:
            break
        cross_edges = join_node_attributes(
            remaining, mappings[-1], min(n_nodes, 2 * n_edges)
        ).filter("src_leader != dst_leader")
        contracted = cross_edges.selectExpr(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        previous = remaining
        remaining = materialize(contracted.distinct())
        release(previous)
    return relabel_by_min_node(
        apply_label_mappings(labels, mappings, n_nodes), n_nodes
    ).toDF("node_id", "island_id", "island_size")


def apply_label_mappings(
    labels: DataFrame, mappings: list[DataFrame], n_nodes: int
) -> DataFrame:
    """Apply a sequence of old-to-new mappings to the ``label`` column. Unmapped labels are unchanged.

    The mappings get progressively smaller, so they are composed last to first and ``labels`` is joined only once.
    """
    if not mappings:
        return labels
    mapping, *later_mappings = mappings
    composed = apply_label_mappings(
        mapping.toDF("old", "label"), later_mappings, n_nodes
    )
    joined = lookup(
        labels, composed.toDF("label", "new"), ["label"], "left", dimension_rows=n_nodes
    )
    relabelled = materialize(
        joined.withColumn("label", coalesce("new", "label")).select(*labels.columns)
    )
    release(composed)
    return relabelled


def relabel_by_min_node(labels: DataFrame, n_nodes: int) -> DataFrame:
    """Return ``node_id, smallest, size``: each node with the minimum node id and size of its ``label`` group."""
    groups = with_group_aggregates(
        labels, ["label"], n_nodes, smallest=F.min("node_id"), size=count("*")
    )
    return groups.select("node_id", "smallest", "size")


def _assign_leaders(edges: DataFrame, n_tasks: int, draw: int) -> DataFrame:
    def find_local_leaders(batches):
        batch_list = list(batches)
        if not batch_list:
            return
        partition = pa.Table.from_batches(batch_list)
        endpoints = np.concatenate(
            [partition["src"].to_numpy(), partition["dst"].to_numpy()]
        )
        hashes = np.concatenate(
            [partition["src_lot"].to_numpy(), partition["dst_lot"].to_numpy()]
        )
        ids, first_idx, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_idx], kind="stable")
        leader_idx = hash_order[
            smallest_linked(len(ids), *np.split(np.argsort(hash_order)[inverse], 2))
        ]
        yield pa.record_batch(
            {
                "node_id": ids[hash_order],
                "lot": hashes[first_idx][leader_idx],
                "leader": ids[leader_idx],
            }
        )

    # Range partitioning colocates a node's edges while still splitting those of high-degree nodes evenly.
    partitioned = edges.repartitionByRange(n_tasks, "src", "dst").selectExpr(
        "src",
        "dst",
        f"xxhash64(src, {draw}) AS src_lot",
        f"xxhash64(dst, {draw}) AS dst_lot",
    )
    local_leaders = partitioned.mapInArrow(
        find_local_leaders, "node_id bigint, lot bigint, leader bigint"
    )
    return local_leaders.groupBy("node_id").agg(min_by("leader", "lot").alias("leader"))
