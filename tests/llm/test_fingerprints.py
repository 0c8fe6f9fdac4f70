import random

import numpy as np
from pyspark.sql.functions import col

from earshot.llm import fingerprints, jobs
from earshot.llm.fingerprints import BASES, PRIMES, STRIDE, PrefixHashes
from earshot.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import collect_by_id
from tests.support.tables import read_rows


def polynomial_hashes(text: str) -> list[int]:
    hashes = [0, 0]
    for character in reversed(text):
        hashes = [
            (h * int(b) + ord(character) + 1) % int(p)
            for h, b, p in zip(hashes, BASES.flat, PRIMES.flat)
        ]
    return hashes


def test_span_hashes_match_reference_polynomial_hashes():
    text = "".join(
        random.Random(1).choices("a\x00é\U0010ffff", [1, 1, 1, 20], k=3 * STRIDE)
    )
    boundaries = [0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 3 * STRIDE]
    starts, ends = np.array(
        [(start, end) for start in boundaries for end in boundaries if start <= end]
    ).T
    actual = PrefixHashes(["other row", text]).span(
        starts + len("other row"), ends - starts
    )
    assert actual.T.tolist() == [
        polynomial_hashes(text[start:end]) for start, end in zip(starts, ends)
    ]


def test_fingerprints_depend_only_on_full_text(spark, corpus_dir):
    rows_by_id = collect_by_id(jobs.document_fingerprints(spark, corpus_dir))
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        text, fingerprint = text or "", rows_by_id.pop(doc_id).fingerprint
        checkpoints = list(filter(brute_force.is_checkpoint, range(1, len(text) + 1)))
        fields = [
            len(text),
            *polynomial_hashes(text),
            *(polynomial_hashes(text[:length])[0] for length in checkpoints),
        ]
        assert fingerprint == "".join(f"{field:08x}" for field in fields)
    assert not rows_by_id


def test_computes_similarity_from_stored_fingerprints_alone(spark):
    texts = [
        "",
        "a",
        "b",
        *(
            "😀" * head + "x" * tail
            for head in (1, 17, 500, 5000)
            for tail in (0, 1, 300)
        ),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    stored = (
        create_local_dataframe(spark, pairs, "a string, b string")
        .select(*map(fingerprints.fingerprint, "ab"))
        .collect()
    )
    fingerprints_df = create_local_dataframe(
        spark, [*stored, (None, stored[0][0])], "a string, b string"
    )
    actual = [
        score
        for (score,) in fingerprints_df.select(
            fingerprints.fingerprint_similarity("a", "b")
        ).collect()
    ]
    assert actual == [
        *(brute_force.checkpoint_similarity(*pair) for pair in pairs),
        None,
    ]


def test_span_equality_common_extension_and_similarity_match_brute_force(spark):
    rng = random.Random(3)
    # These two Thue-Morse strings collide under polynomial hashing modulo a power of two.
    colliding = [
        "".join("ab"[(n.bit_count() + flip) % 2] for n in range(4096))
        for flip in (0, 1)
    ]
    texts = [
        None,
        "",
        *colliding,
        *("".join(rng.choices("a😀", [9, 1], k=rng.randrange(40))) for _ in range(20)),
    ]
    numbers = [None, -1, 0, 0, 1, 2, 5, 17, 4096]
    rows = [
        (left, right, *rng.choices(numbers, k=3)) for left in texts for right in texts
    ] + [(*colliding, 0, 0, 4096)]
    result_df = create_local_dataframe(
        spark, rows, "a string, b string, i int, j int, n int"
    ).select(
        fingerprints.spans_equal("a", col("i"), "b", col("j"), col("n")),
        fingerprints.longest_common_extension("a", col("i"), "b", col("j")),
        fingerprints.prefix_suffix_similarity("a", "b"),
    )
    for (left, right, i, j, n), actual in zip(rows, result_df.collect(), strict=True):
        left, right = left or "", right or ""
        in_bounds = i in range(len(left) + 1) and j in range(len(right) + 1)
        extension = (
            brute_force.common_prefix_length(left[i:], right[j:]) if in_bounds else 0
        )
        assert actual == (
            in_bounds and n in range(extension + 1),
            extension,
            brute_force.likeness(left, right),
        )
