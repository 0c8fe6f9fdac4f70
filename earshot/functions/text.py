"""Unicode-aware text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)

# Java's \w and \s are ASCII only, so use explicit Unicode classes.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WHITE_SPACE = r"\p{IsWhite_Space}"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip punctuation and symbols; a blank or 'nan' result becomes ''."""
    stripped = regexp_replace(lower(name), f"[^{WORD_CHARACTERS}{WHITE_SPACE}]+", "")
    return regexp_replace(stripped, rf"\A(?:nan|{WHITE_SPACE}*+)\z", "")


def split_words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]{{2,}}"), 0)


def match_key(text: Column | str) -> Column:
    """Lowercase and trim text for use as a join key across catalogs."""
    return regexp_replace(
        lower(text), rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def concat_words_in_order(position: str, word: Column) -> Column:
    """Aggregate exploded words back into text, ordered by ``position`` and skipping nulls."""
    ordered = sort_array(collect_list(struct(position, word.alias("word"))))
    return array_join(ordered["word"], " ")


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points for display, appending '...' if it was longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return coalesce(when(length(text) > max_length, truncated), text)
