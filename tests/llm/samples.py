"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earshot.llm.corpus import SCHEMAS
from earshot.runtime import create_local_dataframe

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}
SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or um".split()

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """row key size count fingerprint kept score shard slot host origin draw arc number serial starts id variant
    sequence_id offset taken target point center peers values run window skip turn member language term
    _salt _part _row a.b `odd`""".split()


def prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with unique IDs and null, blank, tiny, duplicate, repetitive, non-ASCII and very long texts."""
    texts = [
        *(prose(seed, 60 + 13 * seed) for seed in range(24)),
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two words",
        prose(0, 60),
        prose(0, 60).upper(),
        prose(3, 99) + " and a tail",
        "  " + prose(50, 30) + "\n" + prose(5, 125)[200:700] + "\r\n\n",
        "la " * 300,
        "same line here\n \nsame line here\nsame line here \n \n" + prose(51, 70),
        "É é   ß İ 漢字 😀😀 é \x1c \x85 \x00 <|endoftext|> it's #1 $5 a|b "
        + prose(52, 55),
        "x" * 30_000,
        prose(53, 40_000),
    ]
    sources = ["web", "web", "books", None, "Émile", "news"]
    langs = ["en", "de", None]
    return [
        make_document(7 * n - 20, text, langs[n % 3], sources[n % 6])
        for n, text in enumerate(texts)
    ]


def make_dirty_documents() -> list[tuple]:
    """Return duplicate rows, one ID with conflicting texts, null IDs and an all-null row."""
    rows = [make_document(1, prose(1, 80))] * 3 + [
        make_document(2, prose(2, 80)),
        make_document(2, prose(3, 80)),
    ]
    return rows + [
        make_document(None, prose(4, 80)),
        make_document(None, prose(1, 80)),
        (None,) * 5,
    ]


def make_dataframe(spark, rows: list[tuple], name: str = "documents") -> DataFrame:
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items()),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
