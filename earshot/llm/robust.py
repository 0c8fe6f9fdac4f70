"""Minimum-covariance-determinant estimates (Rousseeuw and Van Driessen, 1999) for many groups at once.

The estimate is the mean and covariance of that half of a group whose covariance has the smallest determinant,
so outliers cannot drag it along. A *concentration step* takes the half nearest to the current estimate and
estimates again, which lowers the determinant. Steps are repeated until it settles, from two starts: the
medians and the ordinary estimate. The better result is then refitted on all points that it finds typical.

Everything is built-in expressions. A step is one aggregation: points are summed in narrow rings of equal
distance, and rings are added up from the inside until they hold half the group. No group is sorted or gathered.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    median,
    min_by,
    posexplode,
    rint,
    struct,
)

from earshot.operators.joins import lookup
from earshot.runtime import materialize, release

# A ring spans about 3% of squared distance. The ring in which a half ends counts in proportion.
RINGS_PER_LOG = 32
# A start has settled when a step lowers the logarithm of its determinant by less than this.
TOLERANCE = 0.01
INLIER_SHARE = 0.975


def chi_square_cdf(value: float, degrees: int) -> float:
    half, shape = value / 2, degrees / 2
    terms = range(int(value) + 64) if value > 0 else ()
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The squared distance, to three decimals, within which that share of normally distributed points lies."""
    thousandths = range(1000 * (10 * degrees + 100))
    return (
        bisect_left(
            thousandths,
            probability,
            key=lambda value: chi_square_cdf(value / 1000, degrees),
        )
        / 1000
    )


def squared_distance(dimension: int) -> Column:
    """The squared Mahalanobis distance of the column ``point`` under the columns ``center`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimension + j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in _lower_triangle_indices(dimension)
    )
    return expr(f"abs({' + '.join(terms)})")


def robust_estimates(points: DataFrame, least_spreads: Sequence[float]) -> DataFrame:
    """``scope, size, center, precision`` for each ``scope`` of a table whose ``point`` is an array of finite numbers.

    ``precision`` is the inverse covariance, row by row. The squares of ``least_spreads`` are added to the
    variances, so it exists even if half a group is one repeated point or a coordinate is nearly always 0.
    """
    fitting = _RobustEstimator(least_spreads)
    starts = materialize(fitting.starts(points))
    while not (moving := starts.filter(~col("settled"))).isEmpty():
        previous = starts
        starts = materialize(
            fitting.concentrate(points, moving).unionByName(starts.filter("settled"))
        )
        release(previous)
    choice = min_by(
        struct("size", "center", "precision"), struct("log_determinant", "start")
    )
    best = starts.groupBy("scope").agg(choice.alias("best")).select("scope", "best.*")
    estimates = materialize(fitting.reweight(points, best))
    release(starts)
    return estimates


def _lower_triangle_indices(dimension: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimension) for j in range(i + 1)]


class _RobustEstimator:
    """The steps of the fit. A set of points is described by its moments: the sums of 1, x_i and x_i * x_j."""

    def __init__(self, least_spreads: Sequence[float]):
        self.least_spreads = least_spreads
        self.dimension = len(least_spreads)
        self.axes = range(self.dimension)
        self.moments = {
            "m": "1D",
            **{f"m_{i}": f"point[{i}]" for i in self.axes},
            **{
                f"m_{i}_{j}": f"point[{i}] * point[{j}]"
                for i, j in _lower_triangle_indices(self.dimension)
            },
        }
        self.sums = [
            expr(f"sum({term}) AS {name}") for name, term in self.moments.items()
        ]

    def starts(self, points: DataFrame) -> DataFrame:
        # Rounding bounds the distinct values that an exact median has to count.
        grains = [spread / 4 for spread in self.least_spreads]
        medians = array(
            *(median(rint(col("point")[i] / grains[i])) * grains[i] for i in self.axes)
        )
        totals = points.groupBy("scope").agg(
            count("*").alias("size"), medians.alias("medians"), *self.sums
        )
        ball = [
            float(i == j) / self.least_spreads[i] ** 2
            for i in self.axes
            for j in self.axes
        ]
        both = array(
            struct(col("medians").alias("center"), lit(ball).alias("precision")),
            struct("center", "precision"),
        )
        return (
            self.estimate(totals, 1.0, "scope", "size", "medians")
            .select("scope", "size", posexplode(both).alias("start", "model"))
            .select("scope", "start", "size", "model.*")
            .withColumns({"log_determinant": lit(math.inf), "settled": lit(False)})
        )

    def concentrate(self, points: DataFrame, starts: DataFrame) -> DataFrame:
        keys = ["scope", "start", "size", "before"]
        ring = floor(
            log(squared_distance(self.dimension) + 0.01) * RINGS_PER_LOG
        ).alias("ring")
        matched = lookup(
            points, starts.withColumnRenamed("log_determinant", "before"), ["scope"]
        )
        rings = matched.groupBy(*keys, ring).agg(*self.sums)
        half = expr(f"least(size, (size + {self.dimension + 1}) DIV 2)")
        nearer = F.sum("m").over(
            Window.partitionBy("scope", "start").orderBy("ring")
        ) - col("m")
        halves = (
            rings.withColumn("share", least((half - nearer) / col("m"), lit(1.0)))
            .filter("share > 0")
            .groupBy(*keys)
            .agg(*(expr(f"sum(share * {name}) AS {name}") for name in self.moments))
        )
        settled = col("before") - col("log_determinant") < TOLERANCE
        return (
            self.estimate(halves, 0.5, *keys)
            .withColumn("settled", settled)
            .drop("before")
        )

    def reweight(self, points: DataFrame, best: DataFrame) -> DataFrame:
        is_typical = squared_distance(self.dimension) <= chi_square_quantile(
            INLIER_SHARE, self.dimension
        )
        typical = (
            lookup(points, best, ["scope"])
            .filter(is_typical)
            .groupBy("scope", "size")
            .agg(*self.sums)
        )
        return self.estimate(typical, INLIER_SHARE, "scope", "size").drop(
            "log_determinant"
        )

    def estimate(self, moments: DataFrame, share: float, *kept: str) -> DataFrame:
        """``center, precision, log_determinant`` from the moments of the innermost ``share`` of each group."""
        d = self.dimension
        # The inner part of a normal distribution is narrower than the whole by a known factor.
        widening = (
            1.0
            if share == 1
            else share / chi_square_cdf(chi_square_quantile(share, d), d + 2)
        )
        covariance = ", ".join(
            f"{widening}D * (m_{max(i, j)}_{min(i, j)} - m_{i} * m_{j} / m) / m + {(i == j) * spread**2}D"
            for i, spread in enumerate(self.least_spreads)
            for j in self.axes
        )
        # Sweeping every pivot turns a matrix into minus its inverse; the pivots multiply to its determinant.
        pivot = f"state.matrix[k * {d + 1}]"
        swept = f"""aggregate(
            sequence(0, {d - 1}),
            named_struct('matrix', array({covariance}), 'log_determinant', 0D),
            (state, k) -> named_struct(
                'matrix', transform(state.matrix, (entry, place) -> CASE
                    WHEN place = k * {d + 1} THEN -1 / entry
                    WHEN place DIV {d} = k OR place % {d} = k THEN entry / {pivot}
                    ELSE entry - state.matrix[place - place % {d} + k] * state.matrix[k * {d} + place % {d}] / {pivot}
                END),
                'log_determinant', state.log_determinant + ln({pivot})))"""
        center = ", ".join(f"m_{i} / m" for i in self.axes)
        return moments.selectExpr(
            *kept, f"array({center}) AS center", f"{swept} AS swept"
        ).selectExpr(
            *kept,
            "center",
            "transform(swept.matrix, entry -> -entry) AS precision",
            "swept.log_determinant",
        )
