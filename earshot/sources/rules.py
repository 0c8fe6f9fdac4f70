"""The association rule store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from earshot.sources.store import Store
from earshot.sources.tables import CSV_OPTIONS, load_table

RULE_METRICS = ("support", "confidence", "lift")
RULE_COLUMNS = ("cluster_id", "antecedents", "consequents", *RULE_METRICS)
RULE_STORE_SCHEMA = (
    "cluster_id bigint, antecedents array<string>, consequents array<string>, "
    "support double, confidence double, lift double, origin string"
)


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    """Load external rules and normalize column names, using ``antecedent_support`` if ``support`` is missing."""
    rules = load_table(spark, path)
    rules = rules.toDF(
        *(name.strip().lower().replace(" ", "_") for name in rules.columns)
    )
    if "support" not in rules.columns and "antecedent_support" in rules.columns:
        rules = rules.withColumn("support", col("antecedent_support"))
    return rules


def write_rules(store: Store, rules: DataFrame) -> None:
    """Write rules partitioned by cluster."""
    store.write(
        "rules", rules.hint("rebalance", "cluster_id"), partition_by=["cluster_id"]
    )


def read_rules(store: Store, cluster_id: int | None = None) -> DataFrame:
    """Read stored rules, pruning to a single partition if ``cluster_id`` is given."""
    rules = store.read("rules", RULE_STORE_SCHEMA).select(*RULE_COLUMNS, "origin")
    return (
        rules if cluster_id is None else rules.filter(col("cluster_id") == cluster_id)
    )


def export_rules_csv(store: Store, rules: DataFrame) -> None:
    """Export rules as CSV partitioned by cluster, with antecedents and consequents serialized as JSON arrays."""
    serialized_rules = rules.withColumns(
        {column: to_json(column) for column in ("antecedents", "consequents")}
    )
    store.write(
        "rules_csv", serialized_rules, "csv", partition_by=["cluster_id"], **CSV_OPTIONS
    )
