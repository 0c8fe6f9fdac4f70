"""Jobs that cluster the context vectors and tune clustering hyperparameters."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from earshot.functions.draws import SEED
from earshot.operators.clustering import bipartite, birch, kmeans, quality
from earshot.operators.clustering.kmeans import MAX_ITERATIONS, N_CLUSTERS, STARTS
from earshot.operators.joins import union_by_name
from earshot.operators.linalg.svd import truncated_svd
from earshot.operators.linalg.vectors import Vectors
from earshot.operators.tfidf import TermMatrix
from earshot.plans.features import LATENT_DIMENSIONS
from earshot.plans.inputs import get_or_fit_term_matrix
from earshot.runtime import (
    checkpoint,
    map_concurrently,
    create_local_dataframe,
    materialize,
)
from earshot.sources.store import Store
from earshot.sources.subclusters import load_or_fit_subclusters

ELBOW_KS = range(2, 100)
# Random initialization alone makes costs at adjacent k differ by more than this relative tolerance.
ELBOW_TOLERANCE = 1e-3
# Number of SVD dimensions used for BIRCH and for the comparison with the raw feature space.
WIDE_DIMENSIONS = 500
LATENT_THRESHOLD = 0.5
LATENT_BRANCHING = 50
GRID_THRESHOLDS = (0.1, 0.3, 0.5, 0.7, 0.9)
GRID_BRANCHINGS = (25, 50, 100)
SWEEP_KS = (20, 35, 55, 75)


def elbow_curve(vectors: Vectors) -> DataFrame:
    """Fit k-means once for each k and return ``k, wcss, delta, is_chosen``."""
    k_values = [k for k in ELBOW_KS if k <= vectors.count]
    costs = [
        model.cost
        for model in kmeans.fit_kmeans_sweep(
            vectors, k_values, starts=1, tolerance=ELBOW_TOLERANCE
        )
    ]
    return kmeans.mark_elbow(
        create_local_dataframe(
            vectors.table.sparkSession,
            zip(k_values, costs, strict=True),
            "k int, wcss double",
        )
    )


def choose_k_by_elbow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means for every k from 2 to 99 and choose k by the last unusually steep drop in cost."""
    store = Store(spark, output_dir)
    return store.stage(
        "elbow",
        lambda: elbow_curve(
            get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
        ),
    )


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    starts: int = STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster contexts with k-means, keeping the best of several initializations.

    The labels are saved under a stage name that encodes the parameters.
    """

    def fit_predict() -> DataFrame:
        vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
        best_model = kmeans.fit(vectors, k, starts, max_iterations, seed)
        return best_model.assign(vectors).withColumnRenamed("id", "context_id")

    return Store(spark, output_dir).stage(
        f"kmeans_k{k}_starts{starts}_iterations{max_iterations}_seed{seed}", fit_predict
    )


def _save_run(run: Store, labels: DataFrame, **summary_fields: float) -> DataFrame:
    """Save a run's labels and a summary of its parameters and metrics."""
    saved_labels = run.save("labels", labels.withColumnRenamed("id", "context_id"))
    n_contexts, n_clusters = saved_labels.selectExpr(
        "count(*)", "count(DISTINCT cluster_id)"
    ).first()
    run.report(
        "run_summary", **summary_fields, contexts=n_contexts, clusters_found=n_clusters
    )
    return saved_labels


def svd_kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = LATENT_DIMENSIONS,
    k: int = N_CLUSTERS,
    starts: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster SVD-reduced context vectors with k-means and report the explained variance."""
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    svd = truncated_svd(vectors, dimensions, seed=seed)
    latent_vectors = svd.project(vectors).checkpointed()
    labels = kmeans.fit(latent_vectors, k, starts, seed=seed).assign(latent_vectors)
    return _save_run(
        Store(spark, output_dir).folder(
            f"svd{dimensions}_kmeans_k{k}_starts{starts}_seed{seed}"
        ),
        labels.select(
            "id", "cluster_id", lit(svd.explained_variance).alias("explained_variance")
        ),
        dimensions=dimensions,
        k=k,
        starts=starts,
        seed=seed,
        explained_variance=svd.explained_variance,
    )


def birch_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    threshold: float = birch.THRESHOLD,
    branching: int = birch.BRANCHING,
) -> DataFrame:
    """Cluster contexts with BIRCH: build compact subclusters, then merge them into ``k`` clusters."""
    labels = birch.birch(
        get_or_fit_term_matrix(spark, data_dir, output_dir).vectors,
        k,
        threshold,
        branching,
    )
    run = Store(spark, output_dir).folder(
        f"birch_k{k}_threshold{threshold}_branching{branching}"
    )
    return _save_run(run, labels, k=k, threshold=threshold, branching=branching)


def birch_summary_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = birch.THRESHOLD,
    branching: int = birch.BRANCHING,
) -> DataFrame:
    """Save a BIRCH model of the contexts and return subtree statistics for each node.

    A node's binary ``path`` is prefixed by its parent's path. The radii show the depth at which contexts form
    compact clusters. The saved model can be reloaded to assign labels for any k, or merged with another model.
    """
    model_store = Store(spark, output_dir).folder(
        f"birch_model_threshold{threshold}_branching{branching}"
    )
    model = load_or_fit_subclusters(
        model_store,
        lambda: birch.find_subclusters(
            get_or_fit_term_matrix(spark, data_dir, output_dir).vectors,
            threshold,
            branching,
        ),
    )
    nodes = model_store.stage("nodes", lambda: model.tree.nodes(model.summaries))
    return nodes.selectExpr(
        "path", "depth", "n_summaries AS n_subclusters", "size AS n_contexts", "radius"
    )


def svd_birch_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = WIDE_DIMENSIONS,
    k: int = N_CLUSTERS,
    threshold: float = LATENT_THRESHOLD,
    branching: int = LATENT_BRANCHING,
) -> DataFrame:
    """Cluster SVD-reduced context vectors with BIRCH."""
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    svd = truncated_svd(vectors, dimensions)
    return _save_run(
        Store(spark, output_dir).folder(
            f"svd{dimensions}_birch_k{k}_threshold{threshold}_branching{branching}"
        ),
        birch.birch(svd.project(vectors).checkpointed(), k, threshold, branching),
        dimensions=dimensions,
        k=k,
        threshold=threshold,
        branching=branching,
        explained_variance=svd.explained_variance,
    )


def birch_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    at_once: int = 8,
) -> DataFrame:
    """Grid search BIRCH thresholds and branching factors on all contexts, and write the results as CSV.

    Each row reports the fit and labelling time in seconds, the subcluster and cluster counts, and the
    Euclidean silhouette score, which is -1 for a single cluster. ``is_best`` marks the highest score.
    ``at_once`` sets the number of concurrent trials; use 1 to keep resource contention out of the timings.
    Scores and timings are also written as pivot tables of threshold by branching factor.
    """
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    summaries = checkpoint(birch.as_summaries(vectors))
    param_grid = [
        (threshold, branching)
        for threshold in GRID_THRESHOLDS
        for branching in GRID_BRANCHINGS
    ]

    def run_trial(run: int) -> tuple[tuple, DataFrame]:
        start_time = time.perf_counter()
        subclusters = birch.find_subclusters(vectors, *param_grid[run], summaries)
        labels = materialize(
            subclusters.label(vectors, k).selectExpr(
                f"{run} AS run", "id", "cluster_id AS label"
            )
        )
        return (
            run,
            *param_grid[run],
            time.perf_counter() - start_time,
            subclusters.count,
        ), labels

    trial_stats, trial_labels = zip(
        *map_concurrently(spark, run_trial, range(len(param_grid)), at_once),
        strict=True,
    )
    labels = union_by_name(trial_labels)
    schema = "run int, threshold double, branching_factor int, seconds double, subclusters bigint"
    results = (
        create_local_dataframe(spark, trial_stats, schema)
        .join(
            labels.groupBy("run").agg(
                expr("int(count(DISTINCT label)) AS clusters_found")
            ),
            "run",
            "left",
        )
        .join(
            quality.euclidean_silhouette(
                quality.labelled(vectors, labels), vectors.width
            ),
            "run",
            "left",
        )
        .fillna({"clusters_found": 0, "silhouette": -1.0})
        .withColumn(
            "is_best", expr("row_number() OVER (ORDER BY silhouette DESC, run) = 1")
        )
        .sortWithinPartitions("run")
        .drop("run")
    )
    store = Store(spark, output_dir)
    grid = store.save("birch_grid", results, "csv", header=True)

    def write_pivot_table(metric: str) -> None:
        pivoted = (
            grid.coalesce(1)
            .groupBy("threshold")
            .pivot("branching_factor", list(GRID_BRANCHINGS))
            .max(metric)
        )
        store.write(
            f"birch_grid_{metric}",
            pivoted.sortWithinPartitions("threshold"),
            "csv",
            header=True,
        )

    map_concurrently(spark, write_pivot_table, ("silhouette", "seconds"))
    return grid


def raw_vs_svd_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = WIDE_DIMENSIONS,
) -> DataFrame:
    """Compare k-means on raw and SVD-reduced vectors by cost and cosine silhouette score at four values of k."""
    raw_vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    k_values = [k for k in SWEEP_KS if k < raw_vectors.count]
    spaces = (
        {
            "raw": raw_vectors,
            "svd": truncated_svd(raw_vectors, dimensions)
            .project(raw_vectors)
            .checkpointed(),
        }
        if k_values
        else {}
    )

    def run_sweep(space: str) -> list[tuple]:
        vectors = spaces[space]
        models = list(kmeans.fit_kmeans_sweep(vectors, k_values))
        unit_vectors = quality.l2_normalize(
            kmeans.assign_clusters_per_fit(vectors, models)
        )
        assignments = unit_vectors.table.select(
            "*", posexplode("cluster_ids").alias("run", "label")
        )
        rows = quality.labelled(replace(unit_vectors, table=assignments))
        scores = dict(
            quality.cosine_silhouettes(rows, vectors.width)
            .groupBy("run")
            .avg("silhouette")
            .collect()
        )
        return [
            (space, k_values[run], model.cost, scores.get(run))
            for run, model in enumerate(models)
        ]

    results = [
        row for rows in map_concurrently(spark, run_sweep, spaces) for row in rows
    ]
    return create_local_dataframe(
        spark, results, "space string, k int, wcss double, silhouette double"
    )


def _add_side_and_member(matrix: TermMatrix, labels: DataFrame) -> DataFrame:
    terms = matrix.vocabulary.selectExpr(
        "true AS is_term", "bigint(term_id) AS id", "term"
    )
    side_sql = "IF(is_term, 'term', 'context') AS side"
    member_sql = "coalesce(term, string(id)) AS member"
    return labels.join(terms, ["is_term", "id"], "left").selectExpr(
        side_sql, member_sql, *labels.drop("is_term", "id").columns
    )


def spectral_coclusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run spectral co-clustering, which groups contexts together with their associated terms."""
    matrix = get_or_fit_term_matrix(spark, data_dir, output_dir)
    return _add_side_and_member(matrix, bipartite.coclusters(matrix.vectors, k, seed))


def spectral_biclusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    k_terms: int = bipartite.N_TERM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Find checkerboard biclusters in the balanced term matrix, labelling contexts and terms separately.

    The matrix is balanced by adding ``background`` to every entry and multiplying each row and column by its ``scale``.
    """
    matrix = get_or_fit_term_matrix(spark, data_dir, output_dir)
    run = Store(spark, output_dir).folder(f"biclusters_k{k}_terms{k_terms}_seed{seed}")
    labels = run.save(
        "labels",
        _add_side_and_member(
            matrix, bipartite.biclusters(matrix.vectors, k, k_terms, seed)
        ),
    )
    run.report(
        "run_summary",
        k=k,
        k_terms=k_terms,
        seed=seed,
        contexts=matrix.vectors.count,
        terms=matrix.n_terms,
    )
    return labels
