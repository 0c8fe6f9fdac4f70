"""Build undirected graphs from nearest-neighbour lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from earshot.operators.graph.neighbors import (
    MIN_SIMILARITY,
    fill_neighbors,
    nearest_neighbors,
)
from earshot.operators.joins import lookup
from earshot.operators.linalg.vectors import Vectors
from earshot.runtime import materialize

# Neighbourhood size, including the node itself, of the affinity graph used for the eigengap and the spectral sweep.
AFFINITY_NEIGHBORHOOD = 15


def filter_arcs(arcs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """Return the arcs with similarity above the threshold, excluding self-loops."""
    return arcs.filter((col("src") != col("dst")) & (col("similarity") > threshold))


def to_undirected(arcs: DataFrame) -> DataFrame:
    """Merge arcs in either direction into edges ``src, dst, weight, is_mutual``, weighted by maximum similarity."""
    return (
        arcs.selectExpr(
            "least(src, dst) AS low",
            "greatest(src, dst) AS high",
            "similarity",
            "src < dst AS upward",
        )
        .groupBy("low", "high")
        .agg(F.max("similarity"), expr("bool_or(upward) AND bool_or(NOT upward)"))
        .toDF("src", "dst", "weight", "is_mutual")
    )


def filter_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return the mutual edges from ``to_undirected`` as ``src, dst, weight, similarity``, with weight 1."""
    return (
        edges.filter("is_mutual")
        .selectExpr("src", "dst", "1D", "weight")
        .toDF("src", "dst", "weight", "similarity")
    )


def nodes(edges: DataFrame) -> DataFrame:
    """Return ``node_id, degree`` (weighted degree) for each node with at least one edge."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node_id", "weight")
    return endpoints.groupBy("node_id").agg(F.sum("weight").alias("degree"))


def to_directed(edges: DataFrame) -> DataFrame:
    """Expand each edge into two arcs ``src, dst, weight``, one per direction."""
    return edges.selectExpr("stack(2, src, dst, dst, src)", "weight").toDF(
        "src", "dst", "weight"
    )


def summarize_graphs(edges: DataFrame) -> DataFrame:
    """Return ``graph, n_nodes, n_edges`` for the four graph variants derived from ``to_undirected`` edges."""
    per_node = (
        edges.selectExpr("explode(array(src, dst)) AS node_id", "is_mutual")
        .groupBy("node_id")
        .agg(count("*").alias("ends"), count_if("is_mutual").alias("mutual_ends"))
    )
    return per_node.selectExpr(
        "count(*) AS nodes",
        "count_if(mutual_ends > 0) AS mutual_nodes",
        "coalesce(sum(ends), 0) DIV 2 AS edges",
        "coalesce(sum(mutual_ends), 0) DIV 2 AS mutual_edges",
    ).selectExpr(
        """stack(4,
            'directed', nodes, edges + mutual_edges,
            'undirected', nodes, edges,
            'mutual', nodes, mutual_edges,
            'mutual_no_isolates', mutual_nodes, mutual_edges
        ) AS (graph, n_nodes, n_edges)"""
    )


def affinity_graph(
    vectors: Vectors, neighborhood_size: int = AFFINITY_NEIGHBORHOOD
) -> DataFrame:
    """Build a k-NN graph with no similarity threshold. Mutual edges have weight 1 and all others 0.5."""
    arcs = fill_neighbors(
        nearest_neighbors(vectors, neighborhood_size - 1, threshold=0.0),
        vectors,
        neighborhood_size - 1,
    )
    edges = to_undirected(arcs.withColumn("similarity", lit(1.0)))
    return materialize(
        edges.selectExpr("src", "dst", "IF(is_mutual, 1D, 0.5D) AS weight")
    )


def join_node_attributes(
    edges: DataFrame, node_table: DataFrame, n_nodes: int | None = None
) -> DataFrame:
    """Join a table keyed by ``node_id`` to both endpoints, adding ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for endpoint in ("src", "dst"):
        renamed = node_table.toDF(
            *(
                endpoint if name == "node_id" else f"{endpoint}_{name}"
                for name in node_table.columns
            )
        )
        joined = lookup(
            joined, renamed, [endpoint], dimension_rows=n_nodes, key_source=edges
        )
    return joined


def normalized_laplacian(edges: DataFrame) -> DataFrame:
    """Return the non-zero entries of ``I - D^-1/2 A D^-1/2`` as ``row_id, col_id, value``."""
    degrees = materialize(nodes(edges))
    scaled = join_node_attributes(edges, degrees, degrees.count()).selectExpr(
        "src", "dst", "-weight / sqrt(src_degree * dst_degree) AS weight"
    )
    return (
        to_directed(scaled)
        .union(degrees.selectExpr("node_id", "node_id", "1D"))
        .toDF("row_id", "col_id", "value")
    )
