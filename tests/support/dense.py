"""Reference implementations of the algorithms on dense arrays, independent of the library under test."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.support.tables import read_rows


def tfidf(texts: dict) -> tuple[list, list[str], np.ndarray]:
    """Return the sorted keys of texts with a nonzero vector, the vocabulary and the L2-normalised TF-IDF matrix."""
    keys = sorted(texts)
    term_counts = [Counter(re.findall(r"\w\w+", texts[key].lower())) for key in keys]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    corpus_freq = Counter()
    for counts in term_counts:
        corpus_freq.update(counts)
    eligible = [term for term in doc_freq if 5 <= doc_freq[term] <= 0.95 * len(keys)]
    terms = sorted(sorted(eligible, key=lambda term: (-corpus_freq[term], term))[:5678])
    term_index = {term: index for index, term in enumerate(terms)}
    matrix = np.zeros((len(keys), len(terms)))
    for row, counts in enumerate(term_counts):
        for term in counts.keys() & term_index.keys():
            matrix[row, term_index[term]] = counts[term] * (
                np.log((1 + len(keys)) / (1 + doc_freq[term])) + 1
            )
    nonzero_mask = matrix.any(axis=1)
    matrix = matrix[nonzero_mask]
    return (
        [key for key, nonzero in zip(keys, nonzero_mask, strict=True) if nonzero],
        terms,
        normalize_rows(matrix),
    )


def load_context_tfidf(
    data_dir: str, labelled_only: bool = False
) -> tuple[list[int], list[str], np.ndarray, list]:
    """Deduplicate ``context_texts`` by text and return the ``tfidf`` output followed by each row's label."""
    first_id_by_text, labels = {}, {}
    for context_id, text, label in sorted(read_rows(data_dir, "context_texts")):
        if text is not None and (label is not None or not labelled_only):
            first_id_by_text.setdefault(text, context_id)
            if label is not None:
                labels.setdefault(first_id_by_text[text], label)
    ids, terms, matrix = tfidf(
        {context_id: text for text, context_id in first_id_by_text.items()}
    )
    return ids, terms, matrix, [labels.get(context_id) for context_id in ids]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def svd_project(matrix: np.ndarray, rank: int) -> np.ndarray:
    return (
        matrix
        @ np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1][:, : min(rank, *matrix.shape)]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def compute_centroids(points: np.ndarray, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster centroids in sorted label order and each point's centroid index."""
    _, assignments = np.unique(labels, return_inverse=True)
    return (
        np.array(
            [
                points[assignments == i].mean(axis=0)
                for i in range(assignments.max() + 1)
            ]
        ),
        assignments,
    )


def cost(points: np.ndarray, labels) -> float:
    centroids, assignments = compute_centroids(points, labels)
    return ((points - centroids[assignments]) ** 2).sum()


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        min_sq_distances = squared_distances(points, centroids)[:, 0]
        while len(centroids) < k and min_sq_distances.sum() > 1e-12:
            candidates = points[
                rng.choice(len(points), 6, p=min_sq_distances / min_sq_distances.sum())
            ]
            candidate_sq_distances = np.minimum(
                squared_distances(points, candidates), min_sq_distances[:, None]
            )
            best = candidate_sq_distances.sum(axis=0).argmin()
            centroids = np.vstack([centroids, candidates[best]])
            min_sq_distances = candidate_sq_distances[:, best]
        labels = None
        for _ in range(300):
            previous_labels = labels
            labels = squared_distances(points, centroids).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            centroids = compute_centroids(points, labels)[0]
        costs.append(cost(points, labels))
    return min(costs)


def ward_labels(
    points: np.ndarray, k: int, on_ties: np.ndarray | None = None
) -> np.ndarray:
    """Cluster with Ward linkage, merging the lowest-cost pair until ``k`` clusters remain.

    Exact cost ties are broken in favour of pairs with equal ``on_ties`` values; NaN matches any value.
    """
    tie_penalty = (
        0 if on_ties is None else 1e-12 * (np.abs(on_ties - on_ties[:, None]) > 0)
    )
    centroids = points.copy()
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    costs = squared_distances(centroids, centroids) / 2
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(points) - k):
        a, b = np.unravel_index((costs + tie_penalty).argmin(), costs.shape)
        centroids[a] = (sizes[a] * centroids[a] + sizes[b] * centroids[b]) / (
            sizes[a] + sizes[b]
        )
        sizes[a] += sizes[b]
        labels[labels == b] = a
        costs[b], costs[:, b] = np.inf, np.inf
        updated_costs = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * ((centroids - centroids[a]) ** 2).sum(axis=1)
        )
        costs[a] = costs[:, a] = np.where(np.isinf(costs[a]), np.inf, updated_costs)
    return labels


def partition(labels) -> set[frozenset]:
    """Group row indices by label, so clusterings can be compared regardless of label numbering."""
    groups = defaultdict(set)
    for index, label in enumerate(labels):
        groups[label].add(index)
    return set(map(frozenset, groups.values()))


def mean_silhouette(distances: np.ndarray, labels) -> float:
    _, assignments, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    membership = assignments[:, None] == np.arange(len(sizes))
    distance_sums = (distances - np.diag(np.diag(distances))) @ membership
    a = distance_sums[membership] / np.maximum(sizes[assignments] - 1, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[assignments] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    ).mean()


def euclidean_silhouette(points: np.ndarray, labels) -> float:
    sq_distances = squared_distances(points, points)
    return mean_silhouette(np.sqrt(sq_distances * (sq_distances > 1e-12)), labels)


def load_edges(data_dir: str, mutual: bool = False) -> dict[tuple[int, int], float]:
    arcs = {
        (a, b): weight
        for a, b, weight in read_rows(data_dir, "similarity_arcs")
        if a != b and weight > 0.15
    }
    if mutual:
        return {(a, b): 1.0 for a, b in arcs if a < b and (b, a) in arcs}
    return {
        (min(a, b), max(a, b)): max(weight, arcs.get((b, a), 0))
        for (a, b), weight in arcs.items()
    }


def _internal_weight_and_volume(edges: dict, labels: dict) -> tuple[Counter, Counter]:
    internal_weight, volume = Counter(), Counter()
    for (a, b), weight in edges.items():
        volume[labels[a]] += weight
        volume[labels[b]] += weight
        internal_weight[labels[a]] += 2 * weight * (labels[a] == labels[b])
    return internal_weight, volume


def modularity(edges: dict, labels: dict) -> float:
    internal_weight, volume = _internal_weight_and_volume(edges, labels)
    total = volume.total()
    return sum(
        internal_weight[community] / total - (volume[community] / total) ** 2
        for community in volume
    )


def best_merge_gain(edges: dict, labels: dict) -> float:
    """Return the largest modularity gain from merging two adjacent communities."""
    _, volume = _internal_weight_and_volume(edges, labels)
    total, cut_weights = volume.total(), Counter()
    for (a, b), weight in edges.items():
        if labels[a] != labels[b]:
            cut_weights[frozenset((labels[a], labels[b]))] += weight
    return max(
        (
            2 * w / total - 2 * volume[a] * volume[b] / total**2
            for (a, b), w in cut_weights.items()
        ),
        default=0,
    )


def normalized_association(edges: dict, labels: dict) -> float:
    """Return the sum over clusters of internal edge weight divided by cluster volume."""
    internal_weight, volume = _internal_weight_and_volume(edges, labels)
    return sum(internal_weight[cluster] / volume[cluster] for cluster in volume)


def sequential_louvain(edges: dict) -> dict:
    adjacency = defaultdict(Counter)
    for (a, b), weight in edges.items():
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    degree = {node: adjacency[node].total() for node in adjacency}
    labels = {node: node for node in adjacency}
    volume = dict(degree)
    total = sum(degree.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            previous_label, community_weights = labels[node], Counter(
                {labels[node]: 1e-12}
            )
            for neighbor, weight in adjacency[node].items():
                community_weights[labels[neighbor]] += weight * (neighbor != node)
            volume[previous_label] -= degree[node]
            labels[node] = max(
                (w - degree[node] * volume[c] / total, c)
                for c, w in community_weights.items()
            )[1]
            volume[labels[node]] += degree[node]
            moved |= labels[node] != previous_label
    if len(set(labels.values())) == len(labels):
        return labels
    contracted_edges = Counter()
    for (a, b), weight in edges.items():
        contracted_edges[labels[a], labels[b]] += weight
    parent_labels = sequential_louvain(contracted_edges)
    return {node: parent_labels[label] for node, label in labels.items()}


def laplacian(edges: dict) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted nodes, their degrees and the normalised Laplacian."""
    nodes = sorted({node for pair in edges for node in pair})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    degrees = adjacency.sum(axis=1)
    return (
        nodes,
        degrees,
        np.eye(len(nodes)) - adjacency / np.sqrt(np.outer(degrees, degrees)),
    )


def greedy_pivots(points: np.ndarray) -> list[int]:
    residuals, pivots = points.astype(float), []
    for _ in range(min(points.shape)):
        pivots.append(int((residuals**2).sum(axis=1).argmax()))
        direction = residuals[pivots[-1]] / np.linalg.norm(residuals[pivots[-1]])
        residuals = residuals - np.outer(residuals @ direction, direction)
    return pivots


def spectral_labels(edges: dict, k: int) -> dict:
    nodes, degrees, matrix = laplacian(edges)
    embedding = np.linalg.eigh(matrix)[1][:, :k] / np.sqrt(degrees)[:, None]
    u, _, vt = np.linalg.svd(embedding[greedy_pivots(embedding)].T)
    return dict(zip(nodes, np.abs(embedding @ u @ vt).argmax(axis=1), strict=True))


def cocluster_embedding(matrix: np.ndarray) -> np.ndarray:
    """Return row embeddings followed by column embeddings, using singular pairs 2 to 7 of the scaled matrix."""
    row_scale = np.sqrt(matrix.sum(axis=1))
    column_scale = np.sqrt(matrix.sum(axis=0))
    u, _, vt = np.linalg.svd(
        matrix / row_scale[:, None] / column_scale, full_matrices=False
    )
    return np.vstack(
        [u[:, 1:7] / row_scale[:, None], vt[1:7].T / column_scale[:, None]]
    )
