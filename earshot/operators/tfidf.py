"""TF-IDF vectors of context texts.

MLlib's IDF lacks the +1 offset and L2 normalization used here, so weights are computed with column expressions.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, desc, explode, expr

from earshot.functions.numbers import ratio_excess
from earshot.functions.text import terms
from earshot.operators.joins import lookup
from earshot.operators.linalg.vectors import Vectors
from earshot.operators.windows import number_rows
from earshot.runtime import materialize, task_count

# A vocabulary term must occur in at least 5 contexts and at most 95% of them; the 5678 most frequent are kept.
MIN_DF = 5
MAX_DF_SHARE = 0.95
MAX_TERMS = 5678
# The vocabulary is collected and broadcast if capped at or below this size; otherwise it stays distributed.
MAX_COLLECTED_TERMS = 100_000


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return ``id, expanded_features`` for each distinct non-null text, using its smallest ``context_id`` as ``id``.

    If the input has a ``label_id`` column, its first non-null value by ``context_id`` is kept as ``label``.
    """
    agg_exprs = [F.min("context_id").alias("id")]
    if "label_id" in texts.columns:
        agg_exprs.append(
            expr(
                "min_by(label_id, context_id) FILTER (WHERE label_id IS NOT NULL) AS label"
            )
        )
    return (
        texts.filter("expanded_features IS NOT NULL")
        .groupBy("expanded_features")
        .agg(*agg_exprs)
    )


def assign_text_ids(contexts: DataFrame) -> DataFrame:
    """Assign sequential IDs to already distinct texts in sort order, returning ``id, expanded_features``."""
    return number_rows(
        contexts.select("expanded_features"), ["expanded_features"], "id"
    )


def term_counts(contexts: DataFrame) -> DataFrame:
    """Return each term's document frequency and total count as ``term, df, n_occurrences``.

    Each text emits its distinct terms followed by all its terms, so both counts share one shuffle by term.
    """
    return (
        contexts.select(terms("expanded_features").alias("terms"))
        .withColumn("once", array_distinct("terms"))
        .selectExpr("size(once) AS n_distinct", "concat(once, terms) AS both")
        .selectExpr("n_distinct", "posexplode_outer(both) AS (place, term)")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            expr("count_if(place < n_distinct) AS df"),
            expr("count_if(place >= n_distinct) AS n_occurrences"),
        )
    )


def select_vocabulary(
    counts: DataFrame,
    n_contexts: int,
    min_df: int = MIN_DF,
    max_df_share: float = MAX_DF_SHARE,
    max_terms: int | None = MAX_TERMS,
) -> DataFrame:
    """Filter ``term_counts`` output by document frequency and keep up to ``max_terms`` of the most frequent terms."""
    exceeds_max_df = ratio_excess(col("df"), expr(f"{n_contexts}L"), max_df_share) > 0
    eligible = counts.filter((col("df") >= min_df) & ~exceeds_max_df)
    return (
        eligible
        if max_terms is None
        else eligible.orderBy(desc("n_occurrences"), "term").limit(max_terms)
    )


@dataclass(frozen=True)
class TermMatrix:
    """A sparse TF-IDF matrix of contexts by terms, with L2-normalized rows.

    ``rows`` has ``id, indices, values`` (and ``label``, if present in the input) for contexts with at least one
    vocabulary term. ``n_contexts`` counts all contexts, including those without a row.
    """

    contexts: DataFrame
    vocabulary: DataFrame
    rows: DataFrame
    n_contexts: int
    n_terms: int

    @classmethod
    def fit(
        cls,
        contexts: DataFrame,
        min_df: int = MIN_DF,
        max_df_share: float = MAX_DF_SHARE,
        max_terms: int | None = MAX_TERMS,
    ) -> "TermMatrix":
        """Learn the vocabulary from distinct ``id, expanded_features`` rows and compute their TF-IDF weights."""
        contexts = materialize(contexts)
        n_contexts = contexts.count()
        vocab_terms = select_vocabulary(
            term_counts(contexts), n_contexts, min_df, max_df_share, max_terms
        )
        vocab_terms = vocab_terms.withColumn(
            "idf", expr(f"ln({n_contexts + 1}D / (df + 1)) + 1")
        )
        keys = contexts.drop("expanded_features").columns
        repartitioned = contexts.repartition(
            task_count(contexts, n_contexts, least=500, most=50_000), "id"
        )
        tokens = repartitioned.select(
            *keys, explode(terms("expanded_features")).alias("term")
        )
        if max_terms is None or max_terms > MAX_COLLECTED_TERMS:
            numbered_terms = number_rows(vocab_terms, ["term"], "term_id")
            vocabulary = materialize(
                numbered_terms.withColumn("term_id", expr("int(term_id - 1)"))
            )
            n_terms = vocabulary.count()
            matched_tokens = lookup(tokens, vocabulary, ["term"])
        else:
            indexed_terms = vocab_terms.withColumn(
                "term_id", expr("row_number() OVER (ORDER BY term) - 1")
            )
            arrow_table = indexed_terms.toArrow()
            vocabulary = contexts.sparkSession.createDataFrame(
                arrow_table, indexed_terms.schema
            )
            n_terms = len(arrow_table)
            matched_tokens = tokens.join(broadcast(vocabulary), "term")
        vocabulary = vocabulary.select("term", "term_id", "df", "n_occurrences", "idf")
        return cls(
            contexts,
            vocabulary,
            _build_normalized_vectors(matched_tokens, keys),
            n_contexts,
            n_terms,
        )

    def transform(self, texts: DataFrame) -> DataFrame:
        """Vectorize new texts as ``id, indices, values``, dropping those with no terms in the fitted vocabulary."""
        tokens = texts.select("id", explode(terms("expanded_features")).alias("term"))
        return _build_normalized_vectors(
            lookup(tokens, self.vocabulary, ["term"]), ["id"]
        )

    @cached_property
    def vectors(self) -> Vectors:
        """The row vectors, computed once for reuse by iterative algorithms."""
        return Vectors.of(self.rows, self.n_terms)

    @property
    def cells(self) -> DataFrame:
        """The non-zero matrix entries as ``id, term_id, weight``."""
        return self.rows.selectExpr(
            "id", "inline(arrays_zip(indices, values)) AS (term_id, weight)"
        )

    @property
    def weights(self) -> DataFrame:
        """The non-zero matrix entries as ``context_id, term, weight``."""
        return self.cells.join(self.vocabulary, "term_id").selectExpr(
            "id AS context_id", "term", "weight"
        )


def _build_normalized_vectors(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each context's TF-IDF weights into an L2-normalized sparse vector, sorted by term ID.

    The number of entries is bounded by the vocabulary size, and equal term counts give bitwise-identical vectors.
    """
    l2_norm_sql = "sqrt(aggregate(cells.raw, 0D, (total, raw) -> total + raw * raw))"
    return (
        tokens.groupBy(*keys, "term_id", "idf")
        .agg(expr("count(*) * idf AS raw"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(term_id, raw))) AS cells"))
        .selectExpr(
            *keys,
            "cells.term_id AS indices",
            f"zip_with(cells.raw, array_repeat({l2_norm_sql}, size(cells)), (raw, length) -> raw / length) AS values",
        )
    )
