"""DuckDB reference queries that tests compare the graph jobs against, using brute-force pairwise computation."""

from earshot.plans.features_sql import TERM_MATRIX_CTES

_COSINE_CTES = f"""{TERM_MATRIX_CTES},
cosines AS (
    SELECT a.context_id AS src, b.context_id AS dst, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.context_id <> b.context_id GROUP BY ALL
)"""

_RANK = "(row_number() OVER (PARTITION BY src ORDER BY round(similarity, 9) DESC, dst))::INT"

_NEIGHBOR_CTES = f"""{_COSINE_CTES},
neighbors AS (
    SELECT src, dst, {_RANK} AS rank, similarity FROM cosines WHERE round(similarity, 9) > 0.15 QUALIFY rank <= 9
)"""

_SAVED_EDGE_CTES = """
arcs AS (FROM similarity_arcs WHERE src <> dst AND similarity > 0.15),
edges(src, dst, similarity, is_mutual) AS (
    SELECT least(src, dst), greatest(src, dst), max(similarity), count(*) = 2 FROM arcs GROUP BY 1, 2
),
ends AS (SELECT unnest([src, dst]) AS node_id, is_mutual FROM edges)"""

NEAREST_NEIGHBORS_SQL = f"WITH {_NEIGHBOR_CTES} SELECT * FROM neighbors"

NEIGHBOR_GRAPH_SQL = f"""
WITH {_NEIGHBOR_CTES}
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(similarity) AS weight, count(*) = 2 AS is_mutual
FROM neighbors GROUP BY 1, 2
"""

NORMALIZED_LAPLACIAN_SQL = f"""
WITH {_COSINE_CTES},
ids AS (SELECT DISTINCT context_id FROM weights),
unrelated AS (
    SELECT context_id AS src, unnest((SELECT list(context_id ORDER BY context_id)[:15] FROM ids)) AS dst, 0 FROM ids
),
chosen AS (
    FROM (SELECT src, dst, max(similarity) AS similarity FROM (FROM cosines UNION ALL FROM unrelated) GROUP BY ALL)
    WHERE src <> dst QUALIFY {_RANK} <= 14
),
affinity AS (
    SELECT src AS row_id, dst AS col_id, count(*) / 2 AS affinity
    FROM (SELECT src, dst FROM chosen UNION ALL SELECT dst, src FROM chosen) GROUP BY ALL
)
SELECT row_id, col_id,
    -affinity / sqrt(sum(affinity) OVER (PARTITION BY row_id) * sum(affinity) OVER (PARTITION BY col_id)) AS value
FROM affinity
UNION ALL SELECT DISTINCT row_id, row_id, 1 FROM affinity
"""

MUTUAL_GRAPH_SQL = f"WITH {_SAVED_EDGE_CTES} SELECT src, dst, 1::DOUBLE AS weight, similarity FROM edges WHERE is_mutual"

MUTUAL_NODES_SQL = f"WITH {_SAVED_EDGE_CTES} SELECT node_id, count(*) AS degree FROM ends WHERE is_mutual GROUP BY node_id"

GRAPH_SUMMARY_SQL = f"""
WITH {_SAVED_EDGE_CTES}, n AS (SELECT count(DISTINCT node_id) FROM ends)
SELECT 'directed' AS graph, (FROM n) AS n_nodes, count(*) AS n_edges FROM arcs
UNION ALL SELECT 'undirected', (FROM n), count(*) FROM edges
UNION ALL SELECT 'mutual', (FROM n), count(*) FROM edges WHERE is_mutual
UNION ALL SELECT 'mutual_no_isolates', count(DISTINCT node_id), count(*) // 2 FROM ends WHERE is_mutual
"""

MUTUAL_ISLANDS_SQL = f"""
WITH RECURSIVE {_SAVED_EDGE_CTES},
links AS (SELECT src, dst FROM edges WHERE is_mutual UNION ALL SELECT dst, src FROM edges WHERE is_mutual),
reached(node_id, origin) AS (
    SELECT node_id, node_id FROM ends
    UNION SELECT dst, origin FROM reached JOIN links ON src = node_id WHERE origin < dst
)
SELECT node_id, min(origin) AS island_id, count(*) OVER (PARTITION BY min(origin)) AS island_size
FROM reached GROUP BY node_id
"""
