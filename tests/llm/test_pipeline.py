# The email address and low-quality texts in this file are synthetic test data.
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from earshot.cli import main
from earshot.jobs import discover_jobs
from earshot.llm import jobs
from earshot.llm.corpus import SCHEMAS
from earshot.llm.tokens import DEFAULT_TOKENIZER, get_tokenizer_path
from earshot.runtime import materialize
from earshot.sources.store import Store
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    prose,
    make_dirty_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import simulate_incomplete_write


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_document(n, prose(n, 100), source="ab"[n % 2]) for n in range(60)
    ]
    pii_doc = make_document(60, f"{prose(60, 100)} someone@mail.example", source="a")
    low_quality_docs = [
        make_document(70, "too short"),
        make_document(71, prose(71, 100).upper()),
        make_document(72, None),
    ]
    duplicates = [make_document(80, clean_docs[0][1]), clean_docs[1]]
    input_dir = write_corpus(
        tmp_path, documents=[*clean_docs, pii_doc, *low_quality_docs, *duplicates]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(SCHEMAS["documents"].items())
        docs = materialize(stage(spark, docs, input_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs
    assert Counter(filtered) == Counter([*clean_docs, pii_doc, *duplicates])
    assert Counter(deduplicated) == Counter([*clean_docs, pii_doc])
    assert Counter(redacted) == Counter(
        [*clean_docs, make_document(60, f"{prose(60, 100)} [EMAIL]", source="a")]
    )
    assert set(mixed) <= set(redacted)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 62, "b": 29.5}, abs=1
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)

    store = Store(spark, tmp_path / "output")
    assert Counter(
        corpus_pipeline.run(spark, input_dir, store.root).collect()
    ) == Counter(packed)
    assert len({(row.doc_id, row.copy, row.piece) for row in packed}) == len(packed)
    simulate_incomplete_write(store.path("sequences"))
    corpus_pipeline.run(spark, input_dir, store.root)
    assert [path.parent.name for path in tmp_path.rglob("v00002")] == ["sequences"]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    unpacked = Counter()
    for row in store.read("sequences").collect():
        unpacked.update(
            zip(
                row.doc_ids,
                map(tuple, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])),
            )
        )
    expected_ids = (
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in mixed
    )
    assert unpacked == Counter(
        (row.doc_id, (*token_ids, 1))
        for row, token_ids in zip(mixed, expected_ids, strict=True)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    rows = make_edge_case_documents() + make_dirty_documents()
    result = stage(
        spark, with_conflicting_columns(make_dataframe(spark, rows)), "unused"
    ).collect()
    if name == "packing":
        assert Counter(row.doc_id for row in result if row.piece == 0) == Counter(
            row[0] for row in rows
        )
    else:
        assert result and set(result) <= set(rows)


@pytest.mark.parametrize("job", [*discover_jobs([jobs]).values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_jobs_run_from_the_command_line(spark, sample_dir, capsys):
    assert (
        main(["personal_data", sample_dir, "--min-score", "0.8", "--show", "1"], [jobs])
        == 0
    )
    assert "base_sha256" in capsys.readouterr().out
