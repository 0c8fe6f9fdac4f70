"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from earshot.limits import BROADCAST_BYTES, GROUP_ROWS
from earshot.runtime import (
    materialize_bucketed,
    materialize,
    get_shuffle_partitions,
    task_count,
)

HOT_KEY_SHARE = 0.001
TILE_COLUMNS = ("_left_part", "_right_part")


def _field_size_sql(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StringType
    ):
        return f"8L + coalesce(8L * array_size({name}) + octet_length(array_join({name}, '')), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"8L + coalesce(8L * array_size({name}), 0)"
    return "8L"


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the DataFrame's uncompressed size is within the broadcast limit.

    The size is measured with a scan, unless all columns are fixed-width and ``max_rows`` is given.
    """
    size_exprs = [_field_size_sql(field) for field in df.schema]
    if max_rows is not None and set(size_exprs) == {"8L"}:
        size_bytes = 8 * len(size_exprs) * max_rows
    else:
        size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= BROADCAST_BYTES.of(df)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return up to 1,000 key hashes, covering every key with over 0.1% of the rows. False positives are possible."""
    return (
        facts.select(xxhash64(*keys).alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    dimension_rows: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a ``dimension`` (inner, left, left_semi or left_anti).

    Use a broadcast join if the dimension passes ``fits_broadcast``, and ``salted_join`` otherwise.
    """
    if fits_broadcast(dimension, dimension_rows):
        return facts.join(broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how, key_source)


def prefilter_by_key_hash(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``facts`` ahead of an exact join with a semi join on the hash of the columns of ``keys_df``.

    Only hashes are compared, so even many long keys can be broadcast, at the cost of rare false positives.
    Each key column must have the same type in both DataFrames.
    """
    key_hash = xxhash64(*keys_df.columns)
    distinct_hashes = materialize(keys_df.select(key_hash.alias("_digest")).distinct())
    return lookup(
        facts.withColumn("_digest", key_hash), distinct_hashes, ["_digest"], "left_semi"
    ).select(*facts.columns)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    hot_key_hashes: list[int] | None = None,
    is_unique: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their dimension rows for each salt.

    Unless ``hot_key_hashes`` is given, ``find_hot_keys`` scans the facts, or a cheaper ``key_source`` if provided.
    A dimension with unique keys (``is_unique``) partitions evenly, so a shuffle hash join is used to avoid sorting
    the facts.
    """
    if hot_key_hashes is None:
        hot_key_hashes = find_hot_keys(
            facts if key_source is None else key_source, keys
        )
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    n_salts = get_shuffle_partitions(facts)
    # Salting by input partition also spreads exact duplicates, and gives the same salt on a retry.
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted_facts.join(
        salted_dimension.hint("shuffle_hash" if is_unique else "merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


@dataclass(frozen=True)
class KeyedFacts:
    """A fact table that is joined to several dimensions, each with at most one row per join key.

    After ``placed`` buckets the facts, joins do not shuffle them again, regardless of dimension size. Rows with a
    ``hot`` key are salted across the ``buckets``, as in ``salted_join``.
    """

    rows: DataFrame
    key: str
    buckets: int = 0
    hot: Sequence[int] = ()

    def placed(self) -> "KeyedFacts":
        """Shuffle the facts once into a temporary table bucketed by join key and salt."""
        facts = self.table
        bucket_keys = [self.key, "_salt"]
        n_buckets = max(
            2, task_count(facts, facts.count(), least=50_000, most=GROUP_ROWS.of(facts))
        )
        hot_key_hashes = find_hot_keys(facts, [self.key])
        salt = when(
            xxhash64(self.key).isin(hot_key_hashes), spark_partition_id() % n_buckets
        ).otherwise(0)
        bucketed = materialize_bucketed(
            facts.withColumn("_salt", salt), bucket_keys, n_buckets, compression="zstd"
        )
        return KeyedFacts(bucketed, self.key, n_buckets, hot_key_hashes)

    def joined(self, dimension: DataFrame, how: str = "inner") -> "KeyedFacts":
        if not self.buckets:
            return replace(self, rows=lookup(self.rows, dimension, [self.key], how))
        max_salt = when(xxhash64(self.key).isin(self.hot), self.buckets - 1).otherwise(
            0
        )
        salted_dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        return replace(
            self,
            rows=self.rows.join(
                salted_dimension.hint("shuffle_hash"), [self.key, "_salt"], how
            ),
        )

    @property
    def table(self) -> DataFrame:
        return self.rows.drop("_salt")


def add_tile_columns(
    left: DataFrame, right: DataFrame, key: str, left_parts: str, right_parts: str
) -> tuple[DataFrame, DataFrame]:
    """Split a many-to-many join into tiles of bounded size by adding ``TILE_COLUMNS`` to both sides.

    Each side is hashed by ``key`` into its number of parts (an SQL expression that both sides can
    evaluate) and replicated for every part of the other, so each pair of rows shares exactly one tile.
    """

    def hash_to_part(parts: str) -> Column:
        return expr(f"CAST(pmod(xxhash64({key}), {parts}) AS INT)")

    def explode_parts(parts: str) -> Column:
        return expr(f"explode(sequence(0, CAST({parts} AS INT) - 1))")

    return (
        left.withColumns(
            dict(
                zip(
                    TILE_COLUMNS, (hash_to_part(left_parts), explode_parts(right_parts))
                )
            )
        ),
        right.withColumns(
            dict(
                zip(
                    TILE_COLUMNS, (explode_parts(left_parts), hash_to_part(right_parts))
                )
            )
        ),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
