"""Corpus table schemas and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from earshot.sources.tables import conform_to_schema, load_table, table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        load_table(spark, table_path(data_dir, name)), SCHEMAS[name], name
    )


def select_document_columns(table: DataFrame) -> DataFrame:
    """Select only the columns of the ``documents`` schema."""
    return conform_to_schema(table, SCHEMAS["documents"], "documents")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes. Python's ``bytes.split`` uses exactly the same delimiters as ``WORD``."""
    return null_to_empty(text).cast("binary")


def decodable(text: Column | str) -> Column:
    """Replace invalid UTF-8 with the replacement character so that Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return array_size(split_words(text)).cast("bigint")


def digest(*columns: str) -> Column:
    """Return a 64-bit hash of the columns and their null flags."""
    return xxhash64(
        lit(len(columns)), *columns, *(isnull(column) for column in columns)
    )


def row_key(*content_cols: str) -> Column:
    """Build a non-null document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        digest(*content_cols).alias("content"),
    )


def wrap_rows(table: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return table.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(table: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append ``new_cols``, replacing any with the same name."""
    names = table.schema["row"].dataType.names
    original_cols = [
        col("row").getField(name).alias(name)
        for name in names
        if name.lower() not in new_cols
    ]
    return table.select(
        *original_cols, *(column.alias(name) for name, column in new_cols.items())
    )
