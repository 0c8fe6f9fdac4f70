"""Text statistics computed with built-in Spark expressions, requiring no Python UDFs or shuffles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from earshot.llm.corpus import WHITE_SPACE, WORD, null_to_empty, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null or blank text.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: characters in each class, excluding whitespace;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier one;
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text.
    """
    text = null_to_empty(text)

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, f"{pattern}+", ""))

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_chars_excluding(f"[^{SYMBOLS}]"),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_non_letters": count_chars_excluding(rf"[\p{{L}}{WHITE_SPACE}\p{{M}}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_repeated_windows(tokens)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        split_words(text),
        lambda tokens: _let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it for each array element."""
    return transform(array(value), body)[0]


def _filter_repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. The values must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return _let(sort_array(values), filter_adjacent_duplicates)


def _repeated_windows(tokens: Column) -> Column:
    """Return the start offsets of the windows that occur more than once.

    Integers sort much faster than strings, so each window is first packed into an integer with its hash in the upper
    32 bits and its start in the lower 32. Only windows with equal hashes are then compared word for word.
    """

    def get_window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WORDS)]

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (REPEAT_WORDS - 1), lit(0))
    )
    packed_windows = transform(
        start_tokens,
        lambda _, start: shiftleft(xxhash64(*get_window(start)), 32) + start,
    )
    candidates = transform(
        _filter_repeated(packed_windows, lambda packed: shiftright(packed, 32)),
        unpack_window,
    )
    return _filter_repeated(candidates, lambda candidate: candidate["words"])["start"]


def _count_covered_words(starts: Column) -> Column:
    def sum_coverage(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    return _let(sort_array(starts), sum_coverage)
