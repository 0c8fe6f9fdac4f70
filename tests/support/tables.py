"""Test helpers for writing input tables and temporarily overriding Spark configuration."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from earshot import limits
from earshot.operators.linalg.vectors import Vectors
from earshot.runtime import create_local_dataframe

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()

COLUMNS = {
    "playlist_entries": {
        "user_id": TEXT,
        "artistname": TEXT,
        "trackname": TEXT,
        "playlistname": TEXT,
    },
    "export_lines": {
        "line_id": WHOLE,
        "file_id": WHOLE,
        "exported_at": pa.timestamp("us"),
        "line": TEXT,
    },
    "name_labels": {"playlistname": TEXT, "cluster_id": WHOLE},
    "track_catalog": {"artist_name": TEXT, "track_name": TEXT},
    "context_texts": {
        "context_id": WHOLE,
        "expanded_features": TEXT,
        "label_id": WHOLE,
    },
    "similarity_arcs": {"src": WHOLE, "dst": WHOLE, "similarity": REAL},
    "stored_rules": {
        "rule_id": WHOLE,
        "cluster_id": WHOLE,
        "antecedents": pa.list_(TEXT),
        "consequents": pa.list_(TEXT),
        "support": REAL,
        "confidence": REAL,
        "lift": REAL,
    },
    "lemmas": {"form": TEXT, "lemma": TEXT},
    "relations": {"word": TEXT, "related": TEXT, "kind": TEXT},
    "entities": {"phrase": TEXT, "label": TEXT},
    "word_pos": {"word": TEXT, "pos": TEXT},
    "stop_words": {"word": TEXT},
}

TIGHT_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.setting: 0,
    limits.GROUP_ROWS.setting: 40,
    limits.BLOCK_ROWS.setting: 16,
    limits.SEED_ROWS.setting: 2,
    limits.WARD_ROWS.setting: 20,
    limits.TASK_ARCS.setting: 100,
    limits.POPULAR_TERM_THRESHOLD.setting: 20,
    limits.LARGE_PLAYLIST_TRACKS.setting: 30,
    limits.PRODUCT_ADVANTAGE.setting: 0,
    limits.SKEW_FACTOR.setting: 0,
}


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def sparse_vectors(spark, matrix: np.ndarray) -> Vectors:
    rows = [
        (row_id, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for row_id, row in enumerate(matrix)
    ]
    return Vectors.of(
        create_local_dataframe(
            spark, rows, "id bigint, indices array<int>, values array<double>"
        ),
        matrix.shape[1],
    )


def dense_vectors(spark, matrix: np.ndarray) -> Vectors:
    df = create_local_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, values array<double>"
    )
    return Vectors.of(df, matrix.shape[1])


def simulate_incomplete_write(table_dir: str) -> None:
    """Remove the ``_SUCCESS`` marker from a table written by the test to simulate an interrupted write."""
    (Path(table_dir) / "_SUCCESS").unlink()


@contextmanager
def settings(spark, values: dict):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
