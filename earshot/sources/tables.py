"""Input table schemas, readers and column validation."""

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from earshot.errors import InputError

log = logging.getLogger(__name__)

ENTRY_COLUMNS = ("user_id", "artistname", "trackname", "playlistname")

SCHEMAS = {
    "playlist_entries": dict.fromkeys(ENTRY_COLUMNS, "string"),
    "export_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "exported_at": "timestamp_ntz",
        "line": "string",
    },
    "name_labels": {"playlistname": "string", "cluster_id": "bigint"},
    "track_catalog": {"artist_name": "string", "track_name": "string"},
    "context_texts": {
        "context_id": "bigint",
        "expanded_features": "string",
        "label_id": "bigint",
    },
    "similarity_arcs": {"src": "bigint", "dst": "bigint", "similarity": "double"},
    "lemmas": {"form": "string", "lemma": "string"},
    "relations": {"word": "string", "related": "string"},
    "entities": {"phrase": "string", "label": "string"},
    "word_pos": {"word": "string", "pos": "string"},
    "stop_words": {"word": "string"},
}

# CSV dialect: quotes are escaped by doubling, whitespace is preserved and backslashes are literal.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        load_table(spark, table_path(data_dir, name)), SCHEMAS[name], name
    )


def conform_to_schema(df: DataFrame, schema: dict[str, str], name: str) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types."""
    require_columns(df, schema, name)
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load Parquet or CSV based on the file extension; for any other extension, try Parquet, then CSV."""
    path = str(path).rstrip("/")
    readers = {
        "parquet": lambda: spark.read.parquet(path),
        "csv": lambda: spark.read.csv(path, **CSV_OPTIONS),
    }
    extension = path.rpartition(".")[2].lower()
    formats = [extension] if extension in readers else list(readers)
    last_error = None
    for file_format in formats:
        try:
            return readers[file_format]()
        except (PySparkException, Py4JJavaError) as error:
            last_error = error
    raise InputError(
        f"Cannot read {path} as {' or '.join(formats)}: {str(last_error).splitlines()[0]}"
    ) from last_error


def check_column_presence(df: DataFrame, columns: Iterable[str]) -> dict[str, bool]:
    """Log and return whether each column is present in ``df``."""
    presence = {column: column in df.columns for column in columns}
    for column, present in presence.items():
        log.log(
            logging.INFO if present else logging.WARNING,
            "%s: %s",
            column,
            "found" if present else "missing",
        )
    return presence


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> None:
    """Raise ``InputError`` if ``df`` is missing any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(
            f"{name} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}."
        )
