# All addresses, numbers and keys in this file are synthetic test data.
import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import jobs, pii
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_document,
    make_dataframe,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

FRAGMENTS = [*"a b.c @ . - + ( ) 1 25 256 007 4111 1111 é ٣ _".split(), " ", "\n"]


def scan_pii_matches(text: str, **options) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in pii.scan_text(text, **options)
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "1.2.3.4", "x@y.z", "4111111111111111"]),
        max_size=30,
    ).map("".join)
)
def test_base_spans_match_brute_force(text):
    assert [
        span[:3] for span in pii.scan_text(text) if span[0] in pii.BASE_KINDS
    ] == brute_force.find_base_pii_spans(text)


@pytest.mark.parametrize(
    "kind, right, wrong",
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("iban", "DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432", "GB82WEST12345698765433"),
        ("spanish_identity", "12345678Z", "12345678A"),
        ("french_insurance", "1 85 05 78 006 084 91", "1 85 05 78 006 084 92"),
        ("ssn", "123-45-6789", "666-45-6789"),
        ("ip", "10.0.0.255", "10.0.0.256"),
        ("ipv6", "2001:db8::8a2e:370:7334", "12:30:45"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_matches(kind, right, wrong):
    assert (kind, right) in scan_pii_matches(f"see {right} now")
    assert kind not in dict(scan_pii_matches(f"see {wrong} now"))


def test_context_words_adjust_confidence_scores():
    scores = [
        pii.scan_text(f"{word} 10.2.3.4")[0][3]
        for word in ("version", "about", "server")
    ]
    assert scores == [0.3, 0.6, 0.9]
    assert scan_pii_matches("version 10.2.3.4") == [("ip", "10.2.3.4")]
    assert scan_pii_matches("version 10.2.3.4", always=()) == []
    assert scan_pii_matches("call (555) 010-4477") == [
        ("local_phone", "(555) 010-4477")
    ]
    assert scan_pii_matches("call " + "x " * 40 + "(555) 010-4477") == []
    assert scan_pii_matches("order 123-45-6789") == []
    assert scan_pii_matches('token = "0f1e2d3c4b5a69788796"') == [
        ("secret", "0f1e2d3c4b5a69788796")
    ]
    assert scan_pii_matches('colour = "0f1e2d3c4b5a69788796"') == []


def test_detects_adjacent_card_numbers():
    assert scan_pii_matches("4111111111111111 5500005555555559") == [
        ("listed_card", "4111111111111111"),
        ("listed_card", "5500005555555559"),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "1 ", "a@", "+1 ", "=a", "0:", "a.b-"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    pii.scan_text(unit * 200_000 + " @")
    assert time.process_time() - start_time < 20


def test_report_contains_base_span_counts_and_hash(spark, corpus_dir):
    report = collect_by_id(jobs.personal_data(spark, corpus_dir))
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        spans = (
            brute_force.find_base_pii_spans(text) if text and not text.isalpha() else []
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS]
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert report.pop(doc_id).spans.startswith(serialized_spans)
    assert not report


def test_redaction_changes_only_pii_spans(spark):
    texts = [
        "😀 mail a@b.example or 1.2.3.4@b.example.",
        "+1 (555) 010-4477",
        prose(1, 50),
        "",
        None,
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [make_document(None, text) for text in texts * 2])
    )
    redacted = pii.redact(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [
        "😀 mail [EMAIL] or [EMAIL].",
        "[PHONE]",
        *texts[2:],
    ] * 2
