"""Frequent itemsets of up to three tracks and their association rules, mined for all clusters at once.

MLlib's FP-growth mines one group at a time, has no length limit and yields only single-item consequents,
so the three levels are mined with joins instead. ``item`` may be a track name or a numeric ID.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from earshot.functions.numbers import ratio_excess
from earshot.limits import GROUP_ROWS
from earshot.operators.joins import union_by_name
from earshot.operators.windows import split_hot_groups
from earshot.runtime import materialize, release, task_count

MIN_SUPPORT = 0.015
MIN_CONFIDENCE = 0.3
# Whole clusters are hashed into buckets of about this many frequent itemsets.
ITEMSETS_PER_BUCKET = 500_000
# Number of hash buckets used to detect skew: the largest bucket's load is an upper bound on any prefix's load.
LOAD_BUCKETS = 1024

CLUSTER_COLUMNS = ("cluster_id", "n_baskets")


def filter_frequent_items(
    train: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Filter ``Baskets.train`` to frequent tracks, the only ones that can appear in a mined rule."""
    return train.filter(ratio_excess(col("holders"), col("n_users"), min_support) >= 0)


def frequent_itemsets(train: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``cluster_id, n_baskets, items, holders`` for itemsets that reach ``min_support`` in their cluster.

    ``train`` is ``Baskets.train``. Pairs are generated only from frequent tracks, and triples only from two
    frequent pairs that start with the same track. Each level is counted with map-side aggregation.
    Regardless of its size, a basket has at most (the cluster's mean basket size / ``min_support``) frequent tracks.
    """
    is_frequent = ratio_excess(col("holders"), col("n_baskets"), min_support) >= 0
    singletons = train.withColumnRenamed("n_users", "n_baskets").filter(is_frequent)

    baskets = materialize(
        singletons.groupBy(*CLUSTER_COLUMNS, "basket").agg(
            expr("sort_array(collect_list(item)) AS later")
        )
    )
    pair_rows = _extend_prefixes(
        _rebalance_prefixes(_extend_prefixes(baskets, "a")), "b"
    ).drop("later")
    pairs = materialize(
        pair_rows.groupBy(*CLUSTER_COLUMNS, "a", "b")
        .agg(count("*").alias("holders"))
        .filter(is_frequent)
    )

    extensions = materialize(
        pair_rows.join(pairs, ["cluster_id", "a", "b"], "left_semi")
        .groupBy(*CLUSTER_COLUMNS, "basket", "a")
        .agg(expr("sort_array(collect_list(b)) AS later"))
    )
    triple_rows = _extend_prefixes(
        _rebalance_prefixes(_extend_prefixes(extensions, "b")), "c"
    )
    triples = (
        triple_rows.groupBy(*CLUSTER_COLUMNS, "a", "b", "c")
        .agg(count("*").alias("holders"))
        .filter(is_frequent)
    )
    return union_by_name(
        [
            singletons.selectExpr(
                *CLUSTER_COLUMNS, "array(item) AS items", "holders"
            ).distinct(),
            pairs.selectExpr(*CLUSTER_COLUMNS, "array(a, b) AS items", "holders"),
            triples.selectExpr(*CLUSTER_COLUMNS, "array(a, b, c) AS items", "holders"),
        ]
    )


def offering_rules(
    train: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine only the ``association_rules`` that can be the first, in order of length, to recommend a track to a basket.

    Some basket must contain the antecedents without the consequent, so at least two contain them. A rule a -> b, c
    comes after a -> b and a -> c, which it implies, and a, b -> c matters only if a -> c does not hold. This pruning
    avoids enumerating the triples of a single large basket, which would all be frequent in a small cluster.
    """
    is_frequent = ratio_excess(col("holders"), col("n_baskets"), min_support) >= 0
    is_confident = ratio_excess(col("holders"), col("n_if"), min_confidence) >= 0
    singletons = train.withColumnRenamed("n_users", "n_baskets").filter(is_frequent)
    baskets = materialize(
        singletons.groupBy(*CLUSTER_COLUMNS, "basket").agg(
            expr("collect_list(struct(item, holders)) AS later")
        )
    )
    prefixes = _rebalance_prefixes(
        baskets.selectExpr("*", "inline(later) AS (a, n_if)").filter("n_if > 1")
    )
    pair_rows = prefixes.selectExpr(
        *CLUSTER_COLUMNS, "basket", "a", "n_if", "inline(later) AS (c, n_then)"
    ).filter("a != c")
    pair_counts = pair_rows.groupBy(*CLUSTER_COLUMNS, "a", "n_if", "c", "n_then").agg(
        count("*").alias("holders")
    )
    pairs = materialize(
        pair_counts.filter(is_frequent).withColumn("is_rule", is_confident)
    )

    # Build two-item antecedents from the rarer item, and only for consequents that it does not imply on its own.
    extendable_pairs = pairs.join(
        pairs.filter("NOT is_rule"), ["cluster_id", "a"], "left_semi"
    )
    is_second_antecedent = "holders > 1 AND (n_if < n_then OR n_if = n_then AND a < c)"
    extensions = materialize(
        pair_rows.join(
            extendable_pairs.select("cluster_id", "a", "c", "holders", "is_rule"),
            ["cluster_id", "a", "c"],
        )
        .groupBy(*CLUSTER_COLUMNS, "basket", "a")
        .agg(
            expr(
                f"collect_list(struct(c, holders)) FILTER (WHERE {is_second_antecedent}) AS seconds"
            ),
            expr("collect_list(struct(c, n_then)) FILTER (WHERE NOT is_rule) AS later"),
        )
    )
    release(baskets)
    triples = (
        _rebalance_prefixes(
            extensions.selectExpr(
                *CLUSTER_COLUMNS, "basket", "a", "later", "inline(seconds) AS (b, n_if)"
            )
        )
        .selectExpr(*CLUSTER_COLUMNS, "a", "b", "n_if", "inline(later) AS (c, n_then)")
        .filter("b != c")
        .groupBy(*CLUSTER_COLUMNS, "a", "b", "n_if", "c", "n_then")
        .agg(count("*").alias("holders"))
    )
    rules = union_by_name([pairs, triples]).filter(
        is_frequent & is_confident & (col("holders") < col("n_if"))
    )
    rule_columns = {
        "antecedents": expr("sort_array(array_compact(array(a, b)))"),
        "consequents": array("c"),
    }
    return _add_rule_metrics(rules.withColumns(rule_columns))


def _extend_prefixes(prefixes: DataFrame, item_col: str) -> DataFrame:
    """Explode each prefix's ``later`` array into ``item_col``, leaving only the subsequent tracks in ``later``."""
    return (
        prefixes.select("*", posexplode("later").alias("place", item_col))
        .withColumn("later", expr("slice(later, place + 2, size(later))"))
        .drop("place")
    )


def _rebalance_prefixes(prefixes: DataFrame) -> DataFrame:
    """Repartition prefixes by estimated load, so that a large basket is spread across tasks.

    Identical prefixes from different baskets are co-located unless that would overload a task. Their extensions can
    then be counted locally, without a shuffle.
    """
    prefixes, keys = (
        prefixes.filter("size(later) > 0"),
        prefixes.drop("later", "basket").columns,
    )
    buckets = prefixes.groupBy(pmod(xxhash64(*keys), lit(LOAD_BUCKETS))).agg(
        expr("sum(size(later)) AS work")
    )
    total_load, max_load = (
        value or 0 for value in buckets.agg(F.sum("work"), F.max("work")).first()
    )
    keys += (
        ["basket"]
        if max_load > GROUP_ROWS.of(prefixes) + total_load / LOAD_BUCKETS
        else []
    )
    return prefixes.repartition(
        task_count(prefixes, total_load, 20_000, 2_000_000), *keys
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return every ``antecedents`` -> ``consequents`` split of a frequent itemset that reaches ``min_confidence``.

    Confidence and lift each use a single division of integer counts, so equal ratios compare equal.
    A cluster's itemsets are shuffled once, unless they exceed the per-task row limit.
    """
    regular, hot = split_hot_groups(itemsets, ["cluster_id"])
    splits = (
        _split_itemsets_by_bucket(regular)
        if hot is None
        else union_by_name(
            [_split_itemsets_by_bucket(regular), _split_itemsets_by_join(hot)]
        )
    )
    # A pair yields each of its two rules once as rest -> single; a triple also yields single -> rest.
    directions_sql = """inline(slice(array(
        struct(rest AS antecedents, single AS consequents, n_rest AS n_if, n_single AS n_then),
        struct(single AS antecedents, rest AS consequents, n_single AS n_if, n_rest AS n_then)), 1, size(rest)))"""
    rules = splits.selectExpr(*CLUSTER_COLUMNS, "holders", directions_sql)
    return _add_rule_metrics(
        rules.filter(ratio_excess(col("holders"), col("n_if"), min_confidence) >= 0)
    )


def _split_itemsets_by_bucket(itemsets: DataFrame) -> DataFrame:
    """Split pairs and triples into each ``single`` track and the ``rest``, with counts ``n_single`` and ``n_rest``."""
    n_buckets = task_count(
        itemsets, itemsets.count(), least=20_000, most=ITEMSETS_PER_BUCKET
    )
    sets = itemsets.select(*CLUSTER_COLUMNS, "items", "holders")
    schema = sets.selectExpr(
        "*", "array(holders) AS n_single", "array(holders) AS n_rest"
    ).schema.simpleString()
    subsets_sql = (
        "inline(arrays_zip(items, n_single, n_rest)) AS (item, n_single, n_rest)"
    )
    return (
        sets.withColumn("lot", expr(f"int(pmod(xxhash64(cluster_id), {n_buckets}))"))
        .repartitionById(n_buckets, "lot")
        .groupBy("lot")
        .applyInArrow(_add_subset_counts, schema)
        .selectExpr(*CLUSTER_COLUMNS, "holders", "items", subsets_sql)
        .withColumns(
            {"single": array("item"), "rest": expr("array_remove(items, item)")}
        )
        .drop("items", "item")
    )


def _add_subset_counts(sets: pa.Table) -> pa.Table:
    """Return the pairs and triples with their subsets' support counts. ``sets`` must contain whole clusters."""
    item_lists = sets["items"].combine_chunks()
    clusters = sets["cluster_id"].combine_chunks().dictionary_encode().indices
    sizes = item_lists.value_lengths().to_numpy()
    items = item_lists.flatten().dictionary_encode().indices.to_numpy()
    rows = np.repeat(np.arange(len(sets)), sizes)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    positions = np.arange(len(rows)) - offsets[rows]
    codes = np.zeros((3, len(sets)), np.int64)
    # Encode each (cluster, track) as an integer starting at 1; shorter itemsets are padded with 0.
    encoded = pa.array(
        clusters.to_numpy().astype(np.int64)[rows] << 32 | items
    ).dictionary_encode()
    codes[positions, rows] = encoded.indices.to_numpy() + 1

    def pack_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(first, second) << 32 | np.maximum(first, second)

    itemset_keys = pa.array(pack_key(*codes[:2, sizes < 3]))
    support_counts = sets["holders"].combine_chunks().filter(sizes < 3)
    subset_keys = {
        "n_single": codes[positions, rows],
        "n_rest": pack_key(codes[positions - 1, rows], codes[positions - 2, rows]),
    }
    for name, keys in subset_keys.items():
        sets = sets.append_column(
            name,
            pa.ListArray.from_arrays(
                offsets, support_counts.take(pc.index_in(keys, itemset_keys))
            ),
        )
    return sets.drop_columns("lot").filter(sizes > 1)


def _split_itemsets_by_join(itemsets: DataFrame) -> DataFrame:
    """Compute the same splits as ``_split_itemsets_by_bucket`` with joins, for clusters of any size."""

    def select_counts(subset_col: str, count_col: str) -> DataFrame:
        return itemsets.filter("size(items) < 3").selectExpr(
            "cluster_id", f"items AS {subset_col}", f"holders AS {count_col}"
        )

    return (
        itemsets.filter("size(items) > 1")
        .withColumn("single", explode("items"))
        .selectExpr(
            *CLUSTER_COLUMNS,
            "holders",
            "array(single) AS single",
            "array_remove(items, single) AS rest",
        )
        .join(select_counts("single", "n_single"), ["cluster_id", "single"])
        .join(select_counts("rest", "n_rest"), ["cluster_id", "rest"])
    )


def _add_rule_metrics(rules: DataFrame) -> DataFrame:
    return rules.selectExpr(
        "cluster_id",
        "antecedents",
        "consequents",
        "n_if / n_baskets AS antecedent_support",
        "n_then / n_baskets AS consequent_support",
        "holders / n_baskets AS support",
        "holders / n_if AS confidence",
        "double(holders) * n_baskets / (double(n_if) * n_then) AS lift",
    )
