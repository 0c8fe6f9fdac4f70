"""Lookup tables for playlist name preprocessing."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.tables import read_table


class Lexicon:
    """Lexicon tables in a data directory. Each is loaded lazily, so a job requires only the tables it uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @cached_property
    def lemmas(self) -> DataFrame:
        """``form, lemma``: the base form of a word."""
        return read_table(self._spark, self._data_dir, "lemmas")

    @cached_property
    def entities(self) -> DataFrame:
        """``phrase, label``: named entities (people, organisations, works, places and events)."""
        return read_table(self._spark, self._data_dir, "entities")

    @cached_property
    def word_pos(self) -> DataFrame:
        """``word, pos``: the part-of-speech tags of a word."""
        return read_table(self._spark, self._data_dir, "word_pos")

    @cached_property
    def stop_words(self) -> DataFrame:
        """``word``: general-purpose stop words."""
        return read_table(self._spark, self._data_dir, "stop_words")

    @cached_property
    def relations(self) -> DataFrame:
        """``word, related``: synonyms and hypernyms."""
        return read_table(self._spark, self._data_dir, "relations")
