import hashlib
import random

import duckdb
import pyarrow as pa
import pytest

from earshot.errors import InputError
from earshot.llm import jobs, jobs_sql, substrings
from earshot.llm.corpus import read_corpus
from earshot.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_document,
    make_dataframe,
    prose,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table
from tests.support.tables import read_rows, settings


def test_report_matches_brute_force_and_sql(spark, corpus_dir):
    doc_ids, texts, *_ = zip(*sorted(read_rows(corpus_dir, "documents")))
    report = jobs.repeated_passages(spark, corpus_dir).toArrow()
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, text, retained_words in zip(
            doc_ids, texts, brute_force.remove_duplicate_spans(texts, 20)
        )
        for n_words in [len(brute_force.words(text))]
    ]
    assert sorted(tuple(row.values()) for row in report.to_pylist()) == expected
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        assert_same_table(
            report, pa.table(connection.sql(jobs_sql.REPEATED_PASSAGES_SQL))
        )


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    rows, expected = [], {}
    for case in range(2 * 13 * 13):
        length, offsets = 19 + case % 2, divmod(case // 2, 13)
        for copy_index, offset in enumerate(offsets):
            prefix = [
                f"lead{case}-{copy_index}-{position}" for position in range(offset)
            ]
            rows.append(
                make_document(
                    1000 * copy_index + case,
                    " ".join(
                        prefix + [f"w{case}-{position}" for position in range(length)]
                    ),
                )
            )
            expected[rows[-1][0]] = 20 * (copy_index == 1 and length == 20)
    result = collect_by_id(
        remove_repeated_passages(make_dataframe(spark, rows).repartition(5))
    )
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == expected


@pytest.mark.parametrize(
    "window, cover, held",
    [(13, DifferenceCover(), 10_000), (10, DifferenceCover(7, (1, 2, 4)), 70)],
)
def test_deduplicates_random_texts_across_small_batches_and_buckets(
    spark, monkeypatch, window, cover, held
):
    monkeypatch.setattr(substrings, "HELD_RECORDS", held)
    monkeypatch.setattr(substrings, "BATCH_BYTES", 300)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 100)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    docs = make_dataframe(
        spark, [make_document(*row) for row in enumerate(texts)]
    ).repartition(4)
    result = collect_by_id(remove_repeated_passages(docs, window, cover))
    assert [
        result[doc_id].text.split() for doc_id in range(60)
    ] == brute_force.remove_duplicate_spans(texts, window)


def test_preserves_whitespace_in_retained_text(spark):
    docs = make_dataframe(
        spark,
        [
            make_document(1, prose(1, 25)),
            make_document(2, f"  Intro\n\n{prose(1, 25)}\nThe\tend\n"),
        ],
    )
    assert [
        row.text for row in remove_repeated_passages(docs).sort("doc_id").collect()
    ] == [
        prose(1, 25),
        "  Intro\n\nThe\tend\n",
    ]


def test_handles_null_and_duplicate_doc_ids(spark):
    rows = [
        *make_dirty_documents(),
        make_document(5, prose(9, 30)),
        make_document(5, prose(9, 30) + " more"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_dataframe(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert {(row.doc_id, row.n_removed) for row in result if row.n_removed} == {
        (None, 80),
        (5, 30),
    }
    assert sum(row.n_removed for row in result) == 110


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated = remove_repeated_passages(read_corpus(spark, sample_dir))
        deduplicated.collect()
        deduplicated.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_rejects_invalid_difference_covers(spark):
    with pytest.raises(InputError, match="not a difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
    with pytest.raises(InputError, match="period"):
        remove_repeated_passages(make_dataframe(spark, []), window=12)
