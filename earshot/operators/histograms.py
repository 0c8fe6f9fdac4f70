"""Equal-width histograms in one and two dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor, lit, rint, when

from earshot.functions.numbers import finite_or_null


@dataclass(frozen=True)
class Bins:
    """Equal-width bins between the minimum and maximum finite values of a column."""

    column: str
    count: int
    low: float
    high: float
    mean: float | None

    def index(self, decimals: int | None = None) -> Column:
        """Return the bin index of each row, or null for non-finite values.

        With ``decimals``, the position is first rounded to that many decimal places, so floating-point error
        does not push a value on a bin edge into the bin below.
        """
        position = (
            self.count
            * (finite_or_null(self.column) - self.low)
            / ((self.high - self.low) or 1.0)
        )
        if decimals is not None:
            position = rint(position * 10.0**decimals) / 10.0**decimals
        return (
            when(position >= self.count, self.count - 1)
            .otherwise(floor(position))
            .cast("int")
        )


def compute_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int, least_width: float = 0.0
) -> list[Bins]:
    """Compute bins for each column in a single scan.

    A column whose range is zero or below ``least_width`` gets one bin; a column with no finite values gets none.
    """
    values = [finite_or_null(column).cast("double") for column in columns]
    stats = df.agg(
        *(array(F.min(value), F.max(value), avg(value)) for value in values)
    ).first()
    bins = []
    for column, (low, high, mean) in zip(columns, stats, strict=True):
        if low is None:
            bins.append(Bins(column, 0, 0.0, 0.0, None))
        else:
            bins.append(
                Bins(
                    column,
                    1 if low == high or high - low < least_width else n_bins,
                    low,
                    high,
                    mean,
                )
            )
    return bins


def histogram(
    df: DataFrame, bins: Bins, count_column: str, decimals: int | None = None
) -> DataFrame:
    """Return ``bin, bin_start`` and the row count as ``count_column``, including empty bins."""
    binned = df.select(bins.index(decimals).alias("bin"), lit(1).alias("rows")).filter(
        "bin IS NOT NULL"
    )
    all_bins = df.sparkSession.range(bins.count, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS bin", "0 AS rows"
    )
    bin_start = bins.low + col("bin") * (bins.high - bins.low) / max(bins.count, 1)
    counts = (
        binned.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("rows").alias(count_column))
    )
    return counts.select("bin", bin_start.alias("bin_start"), count_column)


def histogram_2d(df: DataFrame, x: Bins, y: Bins, count_column: str) -> DataFrame:
    """Return ``x_bin, y_bin`` and the row count as ``count_column`` for each non-empty cell."""
    cells = df.select(x.index().alias("x_bin"), y.index().alias("y_bin")).dropna()
    return cells.groupBy("x_bin", "y_bin").agg(F.count("*").alias(count_column))
