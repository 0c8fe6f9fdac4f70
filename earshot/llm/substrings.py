"""Deduplicate passages across the corpus using difference-cover anchors, keeping the first occurrence.

For any two positions, a difference cover guarantees a shift of less than one period that moves both onto
the cover. Two identical windows therefore share an *anchor*: an n-gram that starts on the cover in both
occurrences and is ``period - 1`` words shorter than the window. Only anchors are hashed and shuffled for the
whole corpus, which is 4 of every 13 positions by default.

Each repeated anchor is then extended left and right into the windows that contain it.
These are compared by 128-bit hash, and all but the earliest of identical windows are removed. Occurrences are
never joined pairwise, and each batch resolves its own duplicates before the shuffle, so the job tolerates
passages that appear in any fraction of the documents.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, xxhash64

from earshot.errors import InputError
from earshot.functions.draws import SEED
from earshot.llm.batches import GOLDEN_RATIO, iter_values, split_batches, word_hashes
from earshot.llm.corpus import to_utf8
from earshot.runtime import get_shuffle_partitions

WINDOW_WORDS = 20

# Bytes of input text per hashing batch and per comparison bucket.
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

MAX_ID = (1 << 63) - 1
KEY_COLUMNS = ["id", "variant"]
POSITION_DTYPE = np.dtype([("id", "i8"), ("variant", "i8"), ("start", "i4")])
PAYLOAD_SCHEMA = "bucket int, parcel binary, is_packed boolean"
# Payloads that average fewer records than this are not worth compressing.
MIN_RECORDS_TO_COMPRESS = 32
# A task buffers records until it reaches either the per-bucket average or the overall limit below.
RECORDS_PER_PAYLOAD = 256
HELD_RECORDS = 1 << 20
WORD_AND_SPACE = re.compile(rb"\S+\s*")

# Records and their partition hashes, which determine each record's bucket.
RoutedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise InputError(
                f"{self.residues} is not a difference cover of the period {self.period}."
            )

    def positions(self, count: int) -> np.ndarray:
        """Return the positions below ``count`` that lie on the cover."""
        grid = np.arange(0, count, self.period)[:, None] + sorted(
            {r % self.period for r in self.residues}
        )
        return grid[grid < count]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed``, removing the words of every window that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one; windows are matched against
    the original input. Each word is removed with its trailing whitespace, and all other formatting is preserved.
    Nothing is removed from a text that is null (returned as '') or shorter than the window. Rows with the same id and
    text count as one document and each get its result; different texts with the same id are ordered by hash.
    Other columns are ignored. Each text is processed whole, so a task needs memory for all its words at once.
    """
    anchor_length = window - cover.period + 1
    if anchor_length < 1:
        raise InputError(
            f"A window of {window} words needs a cover whose period is at most {window}."
        )

    def get_anchor_starts(n_words: int, _: None) -> np.ndarray:
        return cover.positions(n_words - anchor_length + 1 if n_words >= window else 0)

    def get_window_starts(n_words: int, spans: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            _coverage_mask(spans - (cover.period - 1), n_words - window + 1)
        )

    texts, buckets = _assign_keys(docs)
    anchors = _find_repeated_ngrams(
        texts,
        get_anchor_starts,
        anchor_length,
        hash_words=1,
        buckets=buckets,
        mark_earliest=True,
    )
    candidates = texts.join(_merge_spans(anchors, cover.period), KEY_COLUMNS)
    windows = _find_repeated_ngrams(
        candidates,
        get_window_starts,
        window,
        hash_words=2,
        buckets=buckets,
        mark_earliest=False,
    )

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            deduped, n_words, n_removed = zip(
                *(_remove_spans(text, spans) for text, spans in _rows(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": deduped,
                    "n_words": n_words,
                    "n_removed": n_removed,
                }
            )

    # Both joins use the same columns of the texts, so Spark shuffles them only once.
    with_spans = texts.join(_merge_spans(windows, window), KEY_COLUMNS, "left")
    cleaned = with_spans.mapInArrow(
        remove_passages, "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _assign_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with the ``KEY_COLUMNS`` that order them, and the number of buckets their n-grams need."""
    texts = docs.select(col("doc_id").cast("bigint"), to_utf8("text").alias("text"))
    num_rows, num_ids, total_bytes = texts.agg(
        F.count("*"), count_distinct("doc_id"), F.sum(F.length("text"))
    ).first()
    # When ids are unique, use a constant variant, which takes no space in a compressed shuffle.
    variant = lit(0).cast("bigint") if num_ids == num_rows else xxhash64("text")
    keyed = texts.withColumns(
        {"id": coalesce("doc_id", lit(MAX_ID)), "variant": variant}
    )
    num_partitions = get_shuffle_partitions(docs)
    return keyed, num_partitions * math.ceil(
        (total_bytes or 1) / (num_partitions * BUCKET_BYTES)
    )


def _find_repeated_ngrams(
    texts: DataFrame,
    get_starts: Callable,
    length: int,
    hash_words: int,
    buckets: int,
    mark_earliest: bool,
) -> DataFrame:
    """Return payloads of ``POSITION_DTYPE`` records for duplicate ``length``-word n-grams at the ``get_starts`` offsets.

    The first occurrence of a repeated n-gram is included only if ``mark_earliest`` is set.
    """
    record_dtype = np.dtype(
        [("hash", "u8", (hash_words,)), *POSITION_DTYPE.descr, ("marked", "?")]
    )
    multipliers = (
        np.random.default_rng(SEED).integers(
            1 << 64, size=(length, hash_words, 1), dtype=np.uint64
        )
        | 1
    )

    def route_batch(batch: pa.RecordBatch) -> RoutedRecords:
        records = _hash_ngrams(batch, get_starts, multipliers, record_dtype)
        is_duplicate = _mark_repeats(records, mark_earliest)
        # Partition duplicates found within the batch by document rather than by hash, to avoid skew from hot passages.
        partition_hashes = np.where(
            is_duplicate, _document_hash(records), records["hash"][:, 0]
        )
        records["hash"][is_duplicate] = 0
        should_emit = records["marked"] | ~is_duplicate
        return records[should_emit], partition_hashes[should_emit]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _coalesce_batches(
            map(route_batch, split_batches(batches, BATCH_BYTES)),
            min(RECORDS_PER_PAYLOAD * buckets, HELD_RECORDS),
        )
        return (
            _serialize_payloads(records, partition_hashes, buckets)
            for records, partition_hashes in chunks
        )

    def find_bucket_duplicates(payloads: pa.Table) -> pa.Table:
        records = _deserialize_payloads(payloads, record_dtype)
        _mark_repeats(records, mark_earliest)
        positions = records[records["marked"]][list(POSITION_DTYPE.names)].astype(
            POSITION_DTYPE
        )
        return pa.table(
            _serialize_payloads(positions, _document_hash(positions), buckets)
        )

    return _group_by_bucket(
        texts.mapInArrow(hash_batches, PAYLOAD_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, PAYLOAD_SCHEMA)


def _merge_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Return ``id, variant, spans``: the merged intervals of size ``length`` that start at each duplicate's position."""

    def merge_intervals(payloads: pa.Table) -> pa.Table:
        positions = _deserialize_payloads(payloads, POSITION_DTYPE)
        ids, variants, starts = (positions[name] for name in POSITION_DTYPE.names)
        order = np.lexsort((starts, variants, ids))
        ids = ids[order]
        variants = variants[order]
        starts = starts[order]
        is_new_document = np.append(
            True, (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])
        )
        is_new_span = is_new_document | (np.diff(starts, prepend=0) > length)
        boundaries = np.column_stack(
            [starts[is_new_span], starts[np.roll(is_new_span, -1)] + length]
        ).reshape(-1)
        offsets = np.append(
            2 * np.flatnonzero(is_new_document[is_new_span]), len(boundaries)
        )
        spans = pa.ListArray.from_arrays(offsets.astype(np.int32), boundaries)
        return pa.table(
            {
                "id": ids[is_new_document],
                "variant": variants[is_new_document],
                "spans": spans,
            }
        )

    return _group_by_bucket(duplicates).applyInArrow(
        merge_intervals, "id bigint, variant bigint, spans array<int>"
    )


def _group_by_bucket(payloads: DataFrame) -> GroupedData:
    return payloads.repartitionById(get_shuffle_partitions(payloads), "bucket").groupBy(
        "bucket"
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray | None]]:
    """Iterate over each text with its spans from a previous step, or None if it has none."""
    span_lists = (
        batch["spans"] if "spans" in batch.column_names else pa.nulls(len(batch))
    )
    return zip(
        iter_values(batch["text"]),
        (spans.values.to_numpy() if spans.is_valid else None for spans in span_lists),
    )


def _hash_ngrams(
    batch: pa.RecordBatch,
    get_starts: Callable,
    multipliers: np.ndarray,
    record_dtype: np.dtype,
) -> np.ndarray:
    """Return a record per selected n-gram, hashed as the sum of its word hashes with a random multiplier per offset."""
    hashes, starts = [], []
    for text, spans in _rows(batch):
        hashes.append(word_hashes(text.split()))
        starts.append(get_starts(len(hashes[-1]), spans))
    counts = [len(row) for row in starts]
    records = np.zeros(sum(counts), record_dtype)
    records["start"] = np.concatenate(starts)
    for column in KEY_COLUMNS:
        records[column] = np.repeat(batch[column].to_numpy(), counts)
    flat_hashes = np.concatenate(hashes)
    flat_starts = records["start"] + np.repeat(
        np.cumsum([0, *map(len, hashes[:-1])]), counts
    )
    records["hash"] = sum(
        flat_hashes[flat_starts + i] * multiplier
        for i, multiplier in enumerate(multipliers)
    ).T
    return records


def _mark_repeats(records: np.ndarray, mark_earliest: bool) -> np.ndarray:
    """Mark records with a repeated hash in place, and return a mask of those whose hash occurs earlier."""
    hash_prefixes = records["hash"][:, 0].copy()
    order = np.argsort(hash_prefixes)
    ties = np.flatnonzero(np.diff(hash_prefixes[order]) == 0)
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    candidates = records[is_duplicate]
    order = np.flatnonzero(is_duplicate)[
        np.lexsort(
            (
                candidates["start"],
                candidates["variant"],
                candidates["id"],
                *candidates["hash"].T,
            )
        )
    ]
    candidates = records[order]
    matches_previous = np.zeros(len(order), bool)
    matches_previous[1:] = (candidates["hash"][1:] == candidates["hash"][:-1]).all(
        axis=1
    )
    earliest = np.flatnonzero(~matches_previous)[np.cumsum(~matches_previous) - 1]
    # Duplicate input rows produce the same position several times, which does not count as a repeat.
    position_differs = np.any(
        [
            candidates[name] != candidates[name][earliest]
            for name in POSITION_DTYPE.names
        ],
        axis=0,
    )
    records["marked"][order[position_differs]] = True
    if mark_earliest:
        records["marked"][order[earliest[position_differs]]] = True
    is_duplicate[order] = matches_previous
    return is_duplicate


def _document_hash(records: np.ndarray) -> np.ndarray:
    return (records["id"] ^ records["variant"]).view(np.uint64) * GOLDEN_RATIO


def _coalesce_batches(
    parts: Iterable[RoutedRecords], least: int
) -> Iterator[RoutedRecords]:
    """Concatenate consecutive parts into chunks of ``least`` or more records; the last chunk may be smaller."""
    buffer, count = [], 0
    for records, partition_hashes in parts:
        buffer.append((records, partition_hashes))
        count += len(records)
        if count >= least:
            chunk = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            count = 0
            yield chunk
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _serialize_payloads(
    records: np.ndarray, partition_hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket records by ``partition_hashes`` and serialize them into one row per non-empty bucket.

    Large payloads are transposed into byte planes before compression, since ids and starts compress well that way.
    """
    bucket_ids = ((partition_hashes >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    raw = records.view(np.uint8).reshape(len(records), records.itemsize)[order]
    if is_compressed := len(records) >= MIN_RECORDS_TO_COMPRESS * len(used_buckets):
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = pa.array(
            [
                compressor.compress(rows.T.tobytes())
                for rows in np.split(raw, starts)[1:]
            ],
            pa.binary(),
        )
    else:
        offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
        payloads = pa.Array.from_buffers(
            pa.binary(),
            len(used_buckets),
            [None, pa.py_buffer(offsets), pa.py_buffer(raw)],
        )
    flags = np.full(len(used_buckets), is_compressed)
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int32),
            "parcel": payloads,
            "is_packed": flags,
        }
    )


def _deserialize_payloads(payloads: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    contents = payloads["parcel"].to_numpy()
    is_compressed = payloads["is_packed"].to_numpy()
    planes = (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        for payload in contents[is_compressed]
    )
    decompressed = (
        plane.reshape(record_dtype.itemsize, -1).T.tobytes() for plane in planes
    )
    return np.frombuffer(
        bytearray().join([*contents[~is_compressed], *decompressed]), record_dtype
    )


def _coverage_mask(spans: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of which of ``count`` positions fall within ``spans``, given as alternating starts and ends."""
    return (
        np.cumsum(np.bincount(np.clip(spans, 0, count), minlength=count))[:count] % 2
        == 1
    )


def _remove_spans(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    if spans is None:
        return text, len(text.split()), 0
    tokens = WORD_AND_SPACE.findall(text)
    is_removed = _coverage_mask(spans, len(tokens))
    indent = text[: len(text) - len(text.lstrip())]
    return (
        indent + b"".join(compress(tokens, (~is_removed).tolist())),
        len(tokens),
        int(is_removed.sum()),
    )
