"""Storage for BIRCH models."""

from collections.abc import Callable

from earshot.operators.clustering.birch import Subclusters
from earshot.operators.clustering.summary_tree import SummaryTree
from earshot.sources.store import Store


def load_or_fit_subclusters(
    store: Store, fit: Callable[[], Subclusters]
) -> Subclusters:
    """Load the model from ``store``, fitting and saving it first if no complete model exists."""
    if not store.has("shape"):
        model = fit()
        store.write("pivots", model.tree.pivots)
        store.write("summaries", model.summaries)
        store.write("memberships", model.memberships)
        store.report(
            "shape",
            subclusters=model.count,
            width=model.tree.width,
            threshold=model.threshold,
        )
    metadata = store.figures("shape")
    tree = SummaryTree.of(store.read("pivots"), metadata["width"])
    summaries = store.read("summaries")
    memberships = store.read("memberships")
    return Subclusters(
        summaries, memberships, metadata["subclusters"], tree, metadata["threshold"]
    )
