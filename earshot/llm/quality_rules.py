"""Filter out documents that are too short, too repetitive, or statistical outliers within their peer group.

Each text is represented by a feature vector of six transformed statistics. A minimum covariance determinant estimate
provides the baseline for its language and source, and a document is rejected if its Mahalanobis distance from that
baseline is too large. Covariances are regularized by the sampling noise implied by the corpus's text lengths. No
threshold or variance needs manual tuning, and no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    sort_array,
    sqrt,
    struct,
)

from earshot.llm.corpus import digest, row_key, unwrap_rows, wrap_rows
from earshot.llm.robust import chi_square_quantile, robust_estimates, squared_distance
from earshot.llm.text_statistics import text_statistics
from earshot.operators.joins import lookup, salted_join
from earshot.runtime import materialize, release

FAILS_BASE_RULES = "n_words < 50 OR 2 * n_repeat_words > n_words"

PEER_GROUP_COLUMNS = ("lang", "source")
# A group of this size is weighted equally with its parent group; the exponent sets how fast weight grows with size.
SHRINKAGE_MIDPOINT = 15
SHRINKAGE_EXPONENT = 4
FALSE_POSITIVE_RATE = 1e-4

# Maps each feature to its sampling variance for a text of that length. The square root of a proportion over n units
# has variance 1 / 4n, whatever the proportion. Character features use words as the sampling unit, and each repeat
# marks two three-word windows at once. The standard deviation of word length is assumed to equal its mean.
FEATURE_VARIANCES = {
    "ln(word_chars / n_words)": "1 / n_words",
    "sqrt(n_symbols / word_chars)": "1 / (4 * n_words)",
    "sqrt(n_capitals / word_chars)": "1 / (4 * n_words)",
    "sqrt(n_non_letters / word_chars)": "1 / (4 * n_words)",
    "sqrt(n_dup_lines / n_lines)": "1 / (4 * n_lines)",
    "sqrt(n_repeat_words / n_words)": "6 / (4 * n_words)",
}


def evaluate_documents(
    docs: DataFrame,
    group_cols: Sequence[str] = PEER_GROUP_COLUMNS,
    shrinkage_midpoint: int = SHRINKAGE_MIDPOINT,
    false_alarms: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``distance``, ``kept`` and ``key`` for every row.

    A document fails the base rules if it is too short (including null or empty text) or mostly repetition. It then has
    a null distance and is excluded from the baselines. Any other document is kept unless its distance exceeds the
    threshold with a false positive rate of ``false_alarms`` on normally distributed data. Length alone never makes a
    document an outlier.

    Peer groups are defined by ``group_cols``, using null-safe equality. Each group's estimate is shrunk toward that of
    its parent group, which omits the last of these columns, and so on up to the whole corpus: a group of
    ``shrinkage_midpoint`` texts gets 50% weight, one twice that size 94%, and one half that size 6%.
    Duplicate texts count once per peer group, so they cannot skew the baseline, and all get the same result.
    Other columns are ignored.
    """
    scopes = array(
        *(digest(*group_cols[:depth]) for depth in range(len(group_cols) + 1))
    ).alias("scopes")
    stats_df = materialize(
        docs.select(
            row_key("text", *group_cols).alias("key"),
            scopes,
            text_statistics("text").alias("n"),
        )
    )
    features_df = (
        stats_df.selectExpr(
            "key.doc_id", "n.*", "key", "scopes", "element_at(scopes, -1) AS peers"
        )
        .withColumn("base_failed", expr(FAILS_BASE_RULES))
        .withColumn(
            "point",
            expr(f"IF(base_failed, NULL, array({', '.join(FEATURE_VARIANCES)}))"),
        )
    )
    baselines = _estimate_peer_baselines(
        features_df.filter("NOT base_failed"), shrinkage_midpoint
    )
    max_distance = chi_square_quantile(1 - false_alarms, len(FEATURE_VARIANCES)) ** 0.5
    return (
        lookup(features_df, baselines, ["peers"], "left")
        .withColumn("distance", sqrt(squared_distance(len(FEATURE_VARIANCES))))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
        .drop("scopes", "point", *baselines.columns)
    )


def drop_outliers(
    docs: DataFrame,
    group_cols: Sequence[str] = PEER_GROUP_COLUMNS,
    shrinkage_midpoint: int = SHRINKAGE_MIDPOINT,
    false_alarms: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their original columns."""
    evaluated_df = evaluate_documents(
        docs, group_cols, shrinkage_midpoint, false_alarms
    )
    rejected_keys = materialize(
        evaluated_df.filter("NOT kept").select("key").distinct()
    )
    keyed_df = wrap_rows(docs, key=row_key("text", *group_cols))
    return unwrap_rows(
        salted_join(
            keyed_df, rejected_keys, ["key"], "left_anti", key_source=evaluated_df
        )
    )


def _sampling_spreads(texts: DataFrame) -> list[float]:
    """Return each feature's minimum standard deviation, which applies however uniform a group's fitted half is.

    That half often has no symbols or repeats at all. To avoid rejecting short texts because of sampling noise, this
    uses the sampling variance of the shorter texts: one standard deviation above the mean over all distinct texts.
    """
    stddev_exprs = (
        f"round(sqrt(avg({variance}) + stddev_pop({variance})), 6)"
        for variance in FEATURE_VARIANCES.values()
    )
    return [stddev or 1.0 for stddev in texts.selectExpr(*stddev_exprs).first()]


def _estimate_peer_baselines(valid_df: DataFrame, shrinkage_midpoint: int) -> DataFrame:
    """Return ``peers, center, precision`` for each peer group, applying hierarchical shrinkage across its scopes."""
    texts = materialize(
        valid_df.select(
            "key.content", "peers", "scopes", "point", "n_words", "n_lines"
        ).distinct()
    )
    estimates = robust_estimates(
        texts.selectExpr("explode(scopes) AS scope", "point"), _sampling_spreads(texts)
    )
    group_scopes = (
        texts.select("peers", "scopes")
        .distinct()
        .selectExpr("peers", "posexplode(scopes) AS (depth, scope)")
    )
    weight = expr(
        f"1 / (1 + pow({shrinkage_midpoint} / size, {SHRINKAGE_EXPONENT})) AS trust"
    )
    shrinkage_exprs = (
        f"""aggregate(nested, nested[0].{name},
            (wider, own) -> zip_with(wider, own.{name}, (a, b) -> a + own.trust * (b - a))) AS {name}"""
        for name in ("center", "precision")
    )
    baselines = materialize(
        lookup(group_scopes, estimates, ["scope"])
        .groupBy("peers")
        .agg(
            sort_array(
                collect_list(struct("depth", weight, "center", "precision"))
            ).alias("nested")
        )
        .selectExpr("peers", *shrinkage_exprs)
    )
    release(texts, estimates)
    return baselines
