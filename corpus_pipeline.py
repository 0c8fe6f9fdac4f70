"""Convert raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the ``documents`` columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from earshot.llm.corpus import select_document_columns, read_corpus, word_count
from earshot.llm.jobs import tokenize_with_checksums
from earshot.llm.mixing import plan_mix
from earshot.llm.packing import assemble_sequences, pack_pieces
from earshot.llm.pii import redact
from earshot.llm.quality_rules import drop_outliers
from earshot.llm.simhash import drop_near_duplicates
from earshot.runtime import scratch_scope
from earshot.sources.store import Store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and null, empty, short or repetitive texts. Duplicate rows are kept or dropped together."""
    return drop_outliers(select_document_columns(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(select_document_columns(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact(select_document_columns(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its target weight. Drop texts without words."""
    return plan_mix(select_document_columns(docs), word_count("text")).whole_rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids, indexing duplicates by ``copy``. A text without tokens yields only its end token."""
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is saved as a Parquet table named after the stage, and the assembled training data as
    ``sequences``. A rerun with the same ``output_dir`` resumes after the last completed table.
    """
    store = Store(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    store.stage("sequences", partial(assemble_sequences, docs))
    return docs
