"""Jobs that build k-nearest-neighbour (kNN) graphs of contexts and cluster them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from earshot.functions.draws import SEED
from earshot.operators.clustering import quality
from earshot.operators.clustering.kmeans import N_CLUSTERS
from earshot.operators.graph import edges, spectral
from earshot.operators.graph.components import connected_components
from earshot.operators.graph.eigen import laplacian_spectrum
from earshot.operators.graph.louvain import LEVEL_SHARE, TOLERANCE, louvain, modularity
from earshot.operators.graph.neighbors import (
    MIN_SIMILARITY,
    NEIGHBORHOOD,
    nearest_neighbors,
)
from earshot.operators.joins import union_by_name
from earshot.operators.linalg.vectors import Vectors
from earshot.plans.inputs import labelling_name, get_or_fit_term_matrix
from earshot.runtime import (
    map_concurrently,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from earshot.sources.store import Store
from earshot.sources.tables import read_table

EIGENGAP_VALUES = 330
EIGENVALUE_ERROR = 0.005
SWEEP_SCHEMA = "k int, clusters_found int, silhouette double, davies_bouldin double"


def get_or_build_neighbor_graph(
    store: Store,
    vectors: Vectors,
    neighborhood: int = NEIGHBORHOOD,
    threshold: float = MIN_SIMILARITY,
) -> Store:
    """Return the graph folder for these parameters, building its ``directed`` and ``undirected`` tables if missing."""
    graph_store = store.folder(f"knn_k{neighborhood}_sim{threshold}_n{vectors.count}")
    return _ensure_graph_tables(
        graph_store, lambda: nearest_neighbors(vectors, neighborhood - 1, threshold)
    )


def _ensure_graph_tables(
    graph_store: Store, build_directed_edges: Callable[[], DataFrame]
) -> Store:
    if not graph_store.has("directed", "undirected"):
        graph_store.write(
            "undirected",
            edges.to_undirected(graph_store.stage("directed", build_directed_edges)),
        )
    return graph_store


def knn_graph_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighborhood: int = NEIGHBORHOOD,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Build and store the kNN graph used for graph clustering, and return its undirected edges."""
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    return get_or_build_neighbor_graph(
        Store(spark, output_dir), vectors, neighborhood, threshold
    ).read("undirected")


def knn_directed(
    spark: SparkSession,
    data_dir: str,
    neighborhood: int = NEIGHBORHOOD,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find the exact nearest neighbours of every context. The ``neighborhood`` size includes the context itself."""
    return nearest_neighbors(
        get_or_fit_term_matrix(spark, data_dir).vectors, neighborhood - 1, threshold
    )


def knn_approximate(
    spark: SparkSession, data_dir: str, recall: float = 0.93
) -> DataFrame:
    """Find approximate nearest neighbours in linear-time passes, checking the target ``recall`` on probe vectors."""
    return nearest_neighbors(
        get_or_fit_term_matrix(spark, data_dir).vectors, recall=recall
    )


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.to_undirected(
        edges.filter_arcs(read_table(spark, data_dir, "similarity_arcs"))
    )


def mutual_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build the mutual kNN graph by filtering the stored neighbour lists to reciprocal pairs.

    The ``mutual_edges`` and ``mutual_nodes`` (non-isolated nodes) tables are reused unless ``rebuild`` is set.
    """
    store = Store(spark, output_dir)
    if rebuild or not store.has("mutual_edges", "mutual_nodes"):
        graph = store.save(
            "mutual_edges", edges.filter_mutual_edges(_load_edges(spark, data_dir))
        )
        store.write("mutual_nodes", edges.nodes(graph))
    return store.read("mutual_edges")


def drop_isolates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-isolated nodes of the mutual graph with their degrees."""
    return edges.nodes(
        edges.filter_mutual_edges(_load_edges(spark, data_dir))
    ).selectExpr("node_id", "bigint(degree) AS degree")


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes and edges of the directed, undirected and mutual graphs, with and without isolated nodes."""
    return edges.summarize_graphs(_load_edges(spark, data_dir))


def mutual_graph_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual graph, which limit the nodes that graph clustering can merge."""
    graph = materialize(_load_edges(spark, data_dir))
    return connected_components(edges.filter_mutual_edges(graph), edges.nodes(graph))


def _detect_communities(
    graph: DataFrame, run: Store, seed: int, tolerance: float, level_share: float
) -> DataFrame:
    graph = materialize(graph)
    communities = run.save("labels", louvain(graph, seed, tolerance, level_share))
    n_nodes, n_communities = communities.selectExpr(
        "count(*)", "count_if(node_id = community_id)"
    ).first()
    score = modularity(graph, communities, n_nodes)
    run.report(
        "run_summary",
        nodes=n_nodes,
        edges=graph.count(),
        communities=n_communities,
        modularity=score,
        seed=seed,
    )
    return communities.withColumn("modularity", lit(score))


def louvain_communities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    level_share: float = LEVEL_SHARE,
) -> DataFrame:
    """Run Louvain community detection on the weighted kNN graph, without fixing the number of communities.

    A level ends when the modularity gain available from single-node moves is at most ``tolerance``, or at most
    ``level_share`` of the level's gain so far.
    """
    run = Store(spark, output_dir).folder("louvain")
    return _detect_communities(
        _load_edges(spark, data_dir), run, seed, tolerance, level_share
    )


def louvain_mutual_communities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    level_share: float = LEVEL_SHARE,
) -> DataFrame:
    """Run Louvain community detection on the mutual kNN graph, which yields many small, dense communities."""
    run = Store(spark, output_dir).folder("louvain_mutual")
    return _detect_communities(
        edges.filter_mutual_edges(_load_edges(spark, data_dir)),
        run,
        seed,
        tolerance,
        level_share,
    )


def spectral_graph_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Partition the weighted kNN graph into ``k`` clusters using its lowest Laplacian eigenvectors.

    With ``k`` or more connected components, no edges need to be cut. Whole components are then assigned to clusters,
    and the run summary records this.
    """
    graph = materialize(_load_edges(spark, data_dir))
    components = materialize(connected_components(graph, edges.nodes(graph)))
    run = Store(spark, output_dir).folder(f"spectral_k{k}")
    labels = run.save("labels", spectral.spectral_clusters(graph, k, seed, components))
    counts = (
        components.selectExpr(
            "count(*) AS nodes", "count_if(node_id = island_id) AS islands"
        )
        .first()
        .asDict()
    )
    run.report(
        "run_summary",
        **counts,
        edges=graph.count(),
        k=k,
        seed=seed,
        dealt_whole_islands=counts["islands"] >= k,
    )
    return labels


def stored_graph_clustering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    graph_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Run Louvain and spectral clustering on a stored kNN graph and its mutual subgraph.

    Spectral clustering sets k to the number of Louvain communities in the full graph. ``graph_path`` is a folder
    written by ``knn_graph_store`` and defaults to that job's standard location in ``output_dir``; the graph is built
    there only if it is missing. Clusterings from earlier runs are reused.
    """
    store = Store(spark, output_dir)
    if graph_path is None:
        graph_store = get_or_build_neighbor_graph(
            store, get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
        )
    else:
        graph_store = Store(spark, graph_path)
        _ensure_graph_tables(
            graph_store,
            lambda: nearest_neighbors(
                get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
            ),
        )
    runs = store.folder(
        f"clusters_{labelling_name(graph_path, graph_store.root.rpartition('/')[2])}_seed{seed}"
    )

    def run_clustering(
        method: str, cluster_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        run, graph = runs.folder(method), graph_store.read("undirected")
        graph = edges.filter_mutual_edges(graph) if method.endswith("mutual") else graph
        labels = run.stage(
            "labels", lambda: cluster_fn(graph).toDF("node_id", "community_id")
        )
        if not run.has("run_summary"):
            n_nodes, n_clusters = labels.selectExpr(
                "count(*)", "count(DISTINCT community_id)"
            ).first()
            score = modularity(graph, labels, n_nodes)
            run.report(
                "run_summary",
                nodes=n_nodes,
                edges=graph.count(),
                clusters=n_clusters,
                modularity=score,
            )
        summary = run.figures("run_summary")
        return labels.selectExpr(
            f"'{method}' AS method",
            "node_id AS context_id",
            "bigint(community_id) AS cluster_id",
            f"{summary['clusters']}L AS n_clusters",
            f"{summary['modularity']!r}D AS modularity",
        )

    def cluster_both_graphs(
        method: str, cluster_fn: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        return map_concurrently(
            spark,
            lambda name: run_clustering(name, cluster_fn),
            [method, f"{method}_mutual"],
        )

    communities = cluster_both_graphs("louvain", lambda graph: louvain(graph, seed))
    k = max(1, runs.folder("louvain").figures("run_summary")["clusters"])
    return union_by_name(
        communities
        + cluster_both_graphs(
            "spectral", lambda graph: spectral.spectral_clusters(graph, k, seed)
        )
    )


def normalized_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised Laplacian of the 15-neighbour graph of contexts."""
    return edges.normalized_laplacian(
        edges.affinity_graph(get_or_fit_term_matrix(spark, data_dir).vectors)
    )


def eigengap_k(
    spark: SparkSession, data_dir: str, n_values: int = EIGENGAP_VALUES
) -> DataFrame:
    """Estimate the number of clusters as the k >= 2 with the largest Laplacian eigengap."""
    vectors = get_or_fit_term_matrix(spark, data_dir).vectors
    eigenvalues = []
    if vectors.count >= 3:
        eigenvalues = laplacian_spectrum(
            edges.affinity_graph(vectors), n_values, EIGENVALUE_ERROR
        ).eigenvalues
    return (
        create_local_dataframe(
            spark, enumerate(eigenvalues, start=1), "k int, eigenvalue double"
        )
        .withColumn("gap", expr("lead(eigenvalue) OVER (ORDER BY k) - eigenvalue"))
        .withColumn(
            "is_chosen",
            expr(
                "row_number() OVER (ORDER BY IF(k >= 2, gap, NULL) DESC NULLS LAST, k) = 1"
            ),
        )
    )


def spectral_k_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_k: int = 675,
    last_k: int = 725,
    at_once: int = 9,
) -> DataFrame:
    """Run spectral clustering on the 15-neighbour graph for a range of k, and flag the k with the best silhouette.

    Eigenvectors are computed once and shared by every k. Values of k are scored in batches of ``at_once``, with the
    silhouette accurate to within 0.005. Each result is appended to the TSV table ``spectral_sweep`` as soon as it is
    scored, and values of k already in the table are skipped. Each k must be less than the number of contexts.
    """
    store = Store(spark, output_dir)
    tsv_options = {"format": "csv", "sep": "\t", "header": True}
    if not store.has("spectral_sweep"):
        store.write(
            "spectral_sweep",
            create_local_dataframe(spark, [], SWEEP_SCHEMA),
            **tsv_options,
        )
    completed_ks = {
        row.k
        for row in store.read("spectral_sweep", SWEEP_SCHEMA, **tsv_options).collect()
    }
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    if pending_ks := sorted(
        set(range(first_k, min(last_k + 1, vectors.count))) - completed_ks
    ):
        spectrum = laplacian_spectrum(edges.affinity_graph(vectors), max(pending_ks))
        labels = store.save(
            "spectral_sweep_labels", spectral.label_nodes(spectrum, pending_ks)
        )
        for start in range(0, len(pending_ks), at_once):
            for row in _score_labellings(
                vectors,
                labels.filter(col("k").isin(pending_ks[start : start + at_once])),
            ):
                store.append(
                    "spectral_sweep",
                    create_local_dataframe(spark, [row], SWEEP_SCHEMA),
                    **tsv_options,
                )
    return (
        store.read("spectral_sweep", SWEEP_SCHEMA, **tsv_options)
        .filter(col("k").between(first_k, last_k))
        .withColumn(
            "is_best",
            expr("row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k) = 1"),
        )
    )


def _score_labellings(vectors: Vectors, labels: DataFrame) -> list[tuple]:
    labelled_vectors = quality.labelled(vectors, labels.toDF("run", "id", "label"))

    def compute_silhouettes() -> dict[int, float]:
        return dict(
            quality.euclidean_silhouette(labelled_vectors, vectors.width).collect()
        )

    def compute_davies_bouldin() -> list[Row]:
        ratios = quality.davies_bouldin(labelled_vectors, vectors.width)
        return ratios.groupBy("run").agg(count("*"), avg("worst_ratio")).collect()

    silhouette_by_k, dbi_rows = run_concurrently(
        labelled_vectors.sparkSession, compute_silhouettes, compute_davies_bouldin
    )
    return [
        (k, n_clusters, silhouette_by_k.get(k), dbi)
        for k, n_clusters, dbi in sorted(dbi_rows)
    ]
