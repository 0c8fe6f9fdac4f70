"""Tokenize documents and split the token ids into chunks."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import Model

from earshot.errors import InputError
from earshot.llm.batches import (
    GOLDEN_RATIO,
    buffer_to_texts,
    iter_values,
    texts_to_buffer,
    split_batches,
)
from earshot.llm.corpus import decodable

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

BATCH_BYTES = 4 << 20
CACHE_BYTES = 64 << 20
SLOT_BITS = 23
WORDS_PER_CALL = 32

# Matches Latin letters followed by optional ASCII punctuation.
PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
# Words that ``WORD_STEPS`` and ``BYTE_STEPS`` neither change nor split.
LOWER_WORD = "^[a-zß-öø-ÿ]+$"
SPACED_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Preprocessing steps of a tokenizer that drops whitespace, lowercases and splits letters from punctuation.
WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Preprocessing steps of a byte-level tokenizer, which attaches a space to the following word.
BYTE_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
# Both map visible bytes to their Latin-1 characters and all other bytes to code points from 256 up.
BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
BYTE_TO_UNICODE[[*range(33), *range(127, 161), 173]] = range(256, 324)
NULL_BYTE_CHAR = chr(BYTE_TO_UNICODE[0])


def token_pieces(
    docs: DataFrame, piece_length: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into chunks of ``piece_length``.

    Returns ``doc_id, piece, start, length, ids, doc_tokens``, with ``ids`` packed as little-endian uint32.
    Only a document's last chunk can be shorter. Null or empty text yields one chunk containing just ``end_id``.
    Input rows are not deduplicated, and columns other than ``doc_id`` and ``text`` are ignored.

    ``tokenizer_path`` is a local path or Spark-readable URL of a ``tokenizers`` JSON file, and defaults to
    ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``. Executors do not need a copy of the file.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(read_tokenizer(docs.sparkSession, tokenizer_path))
    )
    end_bytes = _pack_ids([end_id])
    step = piece_length * ID_BYTES

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            encoded = enumerate(
                ids + end_bytes
                for ids in iter_values(encoder.value.encode(batch["text"]))
            )
            chunks = (
                (row, i, len(ids), ids[i : i + step])
                for row, ids in encoded
                for i in range(0, len(ids), step)
            )
            rows, *byte_counts, pieces = zip(*chunks)
            doc_ids, (starts, totals) = (
                batch["doc_id"].take(np.array(rows)),
                np.array(byte_counts, np.int64) // ID_BYTES,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "ids": pieces,
                    "doc_tokens": totals,
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), decodable("text").alias("text"))
    piece_expr = f"CAST(start DIV {piece_length} AS INT) AS piece"
    length_expr = f"length(ids) DIV {ID_BYTES} AS length"
    tokenized = texts.mapInArrow(
        tokenize, "doc_id bigint, start bigint, ids binary, doc_tokens bigint"
    )
    return tokenized.selectExpr(
        "doc_id", piece_expr, "start", length_expr, "ids", "doc_tokens"
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    path = path or get_tokenizer_path(DEFAULT_TOKENIZER)
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    if not Path(path).is_file():
        raise InputError(
            f"There is no tokenizer at {path}; give its path or set TOKENIZER_DIR."
        )
    return Path(path).read_text("utf-8")


class Encoder:
    """Encodes texts as packed token ids. Each Python worker reuses the encoder and its cache across tasks.

    With ``WORD_STEPS`` or ``BYTE_STEPS``, a text's ids are the concatenated ids of its words, so each distinct word
    is encoded once and cached, which is much faster. Tokenizers with other steps fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._encode = None

    def encode(self, texts: pa.Array) -> pa.Array:
        self._encode = self._encode or self._load()
        return self._encode(texts)

    def _load(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        config = json.loads(self.definition)
        steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
            config["pre_tokenizer"]
        )
        added_tokens = config["added_tokens"]
        separator_id = _get_separator_id(config["model"])

        def encode_text(text: str) -> bytes:
            return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

        def encode_uncached(segments: pa.Array) -> pa.Array:
            # Plain words can skip normalization and pre-tokenization, which account for most of the cost.
            is_word = pc.match_substring_regex(
                segments, LOWER_WORD if steps == WORD_STEPS else SPACED_WORD
            )
            word_ids = _encode_words(
                model, _to_byte_level(segments.filter(is_word)), separator_id
            )
            other_ids = encode_full_texts(segments.filter(pc.invert(is_word)))
            mask = is_word.to_numpy(zero_copy_only=False)
            indices = (
                np.where(mask, np.cumsum(mask), len(word_ids) + np.cumsum(~mask)) - 1
            )
            return pa.concat_arrays([word_ids, other_ids]).take(indices)

        def encode_by_word(texts: pa.Array) -> pa.Array:
            split = pc.ascii_split_whitespace(texts)
            words = split.flatten().dictionary_encode()
            letters, punctuation = pc.extract_regex(
                words.dictionary, PLAIN_WORD
            ).flatten()
            prefixes = pc.coalesce(pc.utf8_lower(letters), words.dictionary)
            suffixes = punctuation.fill_null("")
            ids = pc.binary_join_element_wise(
                encode_cached(prefixes), encode_cached(suffixes), b""
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), b""
            )

        def encode_byte_level(texts: pa.Array) -> pa.Array:
            data, offsets = texts_to_buffer(texts)
            boundaries = _find_safe_boundaries(data, offsets)
            list_offsets = np.searchsorted(boundaries, offsets).astype(np.int32)
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    list_offsets, encode_cached(buffer_to_texts(data, boundaries))
                ),
                b"",
            )

        def encode_full_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [encode_text(text) for text in iter_values(texts)], pa.binary()
            )

        def encode_by_segment(texts: pa.Array) -> pa.Array:
            ids = (
                encode_by_word(texts)
                if steps == WORD_STEPS
                else encode_byte_level(texts)
            )
            # Added tokens are matched before splitting and may span segments, so re-encode those texts in full.
            for token in added_tokens:
                has_token = pc.match_substring(texts, token["content"])
                if has_token.true_count:
                    ids = pc.replace_with_mask(
                        ids, has_token, encode_full_texts(texts.filter(has_token))
                    )
            return ids

        encode_cached = _BatchCache(encode_uncached).get
        is_cacheable = not config["model"].get("dropout") and not any(
            token["normalized"] for token in added_tokens
        )
        return (
            encode_by_segment
            if is_cacheable and steps in (WORD_STEPS, BYTE_STEPS)
            else encode_full_texts
        )


def _flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into steps. Drop ``trim_offsets``, which does not affect ids."""
    if config is None:
        return []
    if config["type"] == "Sequence":
        return [
            step
            for child in config.get("normalizers", config.get("pretokenizers"))
            for step in _flatten_steps(child)
        ]
    return [
        {
            setting: value
            for setting, value in config.items()
            if setting != "trim_offsets"
        }
    ]


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer always splits, based only on two adjacent Latin characters.

    Boundaries fall after a run of letters, before the last character of a whitespace run, and after that character
    unless it is a space.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_control = (data >= ord("\t")) & (data <= ord("\r"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # UTF-8 lead byte 0xC3 covers the accented letters plus two symbols to exclude, × and ÷.
    is_accented = (data[:-1] == 0xC3) & (data[1:] & 0x1F != 0x17)
    is_letter[1:] |= is_accented
    is_visible[:-1] |= is_accented
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | is_control[:-1] & is_visible[1:]
    )
    is_boundary[:-2] |= (is_control | (data == ord(" ")))[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _to_byte_level(words: pa.Array) -> list[str]:
    data, offsets = texts_to_buffer(words)
    chars = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    return [chars[start:stop] for start, stop in pairwise(offsets.tolist())]


def _get_separator_id(model_config: dict) -> int | None:
    """Return the null byte's token id if it can separate words without changing their ids, otherwise ``None``."""
    is_boundary_sensitive = any(
        map(
            model_config.get,
            (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
                "unk_token",
            ),
        )
    )
    if (
        model_config["type"] != "BPE"
        or is_boundary_sensitive
        or NULL_BYTE_CHAR in "".join(map("".join, model_config["merges"]))
    ):
        return None
    return model_config["vocab"].get(NULL_BYTE_CHAR)


def _encode_words(model: Model, words: list[str], separator_id: int | None) -> pa.Array:
    """Encode byte-level words as packed ids, batching model calls when given an id from ``_get_separator_id``."""
    ids = []
    ends = [0]
    batch_size = 1 if separator_id is None else WORDS_PER_CALL
    for start in range(0, len(words), batch_size):
        ids += [
            token.id
            for token in model.tokenize(
                NULL_BYTE_CHAR.join(words[start : start + batch_size])
            )
        ]
        ends.append(len(ids))
    ids, ends = np.array(ids, "<u4"), np.array(ends)
    if separator_id is not None:
        separator_indices = np.flatnonzero(ids == separator_id)
        ends = np.sort(np.append(ends, separator_indices))
        ids = np.delete(ids, separator_indices)
        ends = ends - np.searchsorted(separator_indices, ends)
    offsets = (ID_BYTES * ends).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _hash_slots(keys: pa.Array) -> np.ndarray:
    """Hash each key to a cache slot using its first and last eight bytes."""
    data, offsets = texts_to_buffer(keys)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    unused_bits = 8 * (8 - np.minimum(np.diff(offsets), 8).astype(np.uint8))
    hashes = uint64_windows[8:][offsets[:-1]] << unused_bits
    hashes *= GOLDEN_RATIO
    hashes += uint64_windows[offsets[1:]] >> unused_bits
    hashes *= GOLDEN_RATIO
    hashes >>= 64 - SLOT_BITS
    return hashes.view(np.int64)


class _BatchCache:
    """Memoizes a vectorized function of strings, evicting all entries when the cache is full.

    Keys and values are stored in arrays so that a whole batch can be looked up at once. Each slot holds the index of
    the last key inserted there; a colliding key is treated as a cache miss.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self._clear()

    def _clear(self) -> None:
        self.places, self.keys = np.zeros(1 << SLOT_BITS, np.int32), pa.array(
            [""], pa.large_string()
        )
        self.values = self.compute(self.keys)

    def get(self, keys: pa.Array) -> pa.Array:
        if self.keys.nbytes + self.values.nbytes >= CACHE_BYTES:
            self._clear()
        keys = keys.cast(pa.large_string())
        slots = _hash_slots(keys)
        indices = self.places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self.keys.take(indices), keys)
        ).to_numpy()
        if len(misses):
            new_keys = keys.take(misses).dictionary_encode()
            self.values = pa.concat_arrays(
                [self.values, self.compute(new_keys.dictionary)]
            )
            indices[misses] = self.places[slots[misses]] = (
                len(self.keys) + new_keys.indices.to_numpy()
            )
            self.keys = pa.concat_arrays([self.keys, new_keys.dictionary])
        return self.values.take(indices)
