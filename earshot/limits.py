"""Size thresholds at which operators switch to a more distributed execution plan.

Limits only affect plan selection and never cause rows to be dropped. Each can be overridden
through its Spark config key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

MIB = 1 << 20


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size of a table broadcast to the executors.
BROADCAST_BYTES = Limit("spark.earshot.broadcastBytes", 64 * MIB)

# Maximum size of a numeric model (centroids, a term-by-term matrix) held in one process.
MODEL_BYTES = Limit("spark.earshot.modelBytes", 320 * MIB)

# Maximum rows per group ranked or aggregated in a single task.
GROUP_ROWS = Limit("spark.earshot.groupRows", 1_000_000)

# Maximum vectors per side of a block multiplied or summarized in a single task.
BLOCK_ROWS = Limit("spark.earshot.blockRows", 2048)

# Rows per centroid in the weighted summary that initializes k-means before its full passes.
SEED_ROWS = Limit("spark.earshot.seedRowsPerCentre", 100)

# Maximum subcluster centroids merged with Ward linkage in a single task.
WARD_ROWS = Limit("spark.earshot.wardRows", 6144)

# Maximum directed graph edges held in a single task.
TASK_ARCS = Limit("spark.earshot.taskArcs", 500_000)

# Tracks held by more users than this within a cluster are scored per user cohort instead of per pair.
POPULAR_TERM_THRESHOLD = Limit("spark.earshot.popularHolders", 1000)

# Baskets with more tracks than this generate candidates once per user cohort instead of per neighbor.
LARGE_PLAYLIST_TRACKS = Limit("spark.earshot.giantTracks", 2000)

# Approximate number of basket pairs a bitset product can compare for the cost of shuffling one pair.
PRODUCT_ADVANTAGE = Limit("spark.earshot.productAdvantage", 16)

# Maximum training tracks in a cluster scored in a single task.
CLUSTER_ROWS = Limit("spark.earshot.clusterRows", 50_000)

# A cluster uses cohort or product scoring only if popular tracks and large baskets generate this many times
# as many candidates as the rest of the cluster.
SKEW_FACTOR = Limit("spark.earshot.skewFactor", 8)
