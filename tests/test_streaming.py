"""Streaming tests with incremental input and failures injected between a batch's write and its commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earshot.runtime import get_shared_dir
from earshot.sources.store import Store
from earshot.streaming import final_sql
from earshot.streaming.contexts import stream_birch_clusters, stream_vocabulary
from earshot.streaming.entries import stream_baskets, stream_name_flags
from earshot.streaming.ingest import stream_ingest_csv, stream_ingest_daily_outcomes
from earshot.streaming.upserts import UpsertTable
from tests.support import dense
from tests.support.compare import assert_same_table, run_sql
from tests.support.laws import assert_birch, to_sorted_pandas


def write_inbox_file(table, inbox, file_index: int) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"{file_index}.parquet")


def fail_during_second_batch(monkeypatch, run_stream) -> None:
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, batch_id, changes):
        original_upsert(table, batch_id, changes)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (stream_ingest_csv, "export_lines", final_sql.REPAIRED_LINES_SQL),
        (stream_ingest_daily_outcomes, "export_lines", final_sql.DAILY_OUTCOMES_SQL),
        (stream_name_flags, "playlist_entries", final_sql.COUNTED_NAME_FLAGS_SQL),
        (stream_baskets, "playlist_entries", final_sql.BASKETS_SQL),
        (stream_vocabulary, "context_texts", final_sql.TERM_COUNTS_SQL),
    ],
    ids=["ingest", "outcomes", "names", "baskets", "vocabulary"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, sql
):
    source_table = pq.read_table(f"{awkward_dir}/{source}.parquet")
    inbox = tmp_path / "inbox"

    def run_stream():
        return job(spark, awkward_dir, tmp_path / "output", inbox, files_per_batch=1)

    for file_index in range(3):
        write_inbox_file(
            source_table.take(list(range(file_index, len(source_table), 3))),
            inbox,
            file_index,
        )
        if file_index == 1 and job is stream_ingest_csv:
            run_stream()
        elif file_index == 1:
            fail_during_second_batch(monkeypatch, run_stream)
    assert_same_table(run_stream().toArrow(), run_sql(sql, awkward_dir))


def test_late_arriving_artist_updates_stored_flag(spark, tables, tmp_path):
    entries = [("u", "Someone", "t", "Night Owls!"), ("u", "NIGHT OWLS", "t", None)]
    flags = []
    for file_index, entry in enumerate(entries):
        data_dir = tables(playlist_entries=[entry])
        write_inbox_file(
            pq.read_table(f"{data_dir}/playlist_entries.parquet"),
            tmp_path / "inbox",
            file_index,
        )
        flags += stream_name_flags(
            spark, data_dir, tmp_path / "output", tmp_path / "inbox"
        ).collect()
    assert flags == [
        ("Night Owls!", "night owls", True, 1),
        ("Night Owls!", "night owls", False, 1),
    ]


def test_birch_restart_does_not_double_count_contexts(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_stream():
        return stream_birch_clusters(
            spark, sample_dir, tmp_path, k=5, threshold=0.7, branching=4
        )

    fail_during_second_batch(monkeypatch, run_stream)
    ids, _, matrix, _ = dense.load_context_tfidf(sample_dir)
    result = to_sorted_pandas(run_stream(), "context_id")
    assert list(result.context_id) == ids
    assert_birch(matrix, result, threshold=0.7, k=5)


def test_micro_batches_clean_up_temp_tables(spark, awkward_dir):
    temp_store = Store(spark, get_shared_dir(spark))
    existing_names = temp_store.children()
    stream_baskets(spark, awkward_dir)
    assert not [
        name
        for name in temp_store.children()
        if name.startswith("table-") and name not in existing_names
    ]
