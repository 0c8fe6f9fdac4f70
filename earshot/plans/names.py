"""Jobs that derive listening contexts from playlist names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from earshot.operators import names
from earshot.operators.joins import KeyedFacts, lookup
from earshot.operators.windows import top_n_rows
from earshot.runtime import materialize, run_concurrently
from earshot.sources.lexicon import Lexicon
from earshot.sources.store import Store
from earshot.sources.tables import ENTRY_COLUMNS, read_table, require_columns


class NameStages:
    """The four stages of playlist name preprocessing, each with one row per distinct name.

    Stages are computed and stored on demand, reusing any upstream stage completed by an earlier run. Names are
    matched against the artists in ``artists``, an entries table that defaults to ``entries``. Artists and genres
    are only lowercased for matching unless ``spelled_alike`` is set, in which case they are homogenised like the
    playlist names and the affected stages are stored in a ``spelled_alike`` subfolder.
    """

    def __init__(
        self,
        entries: DataFrame,
        lexicon: Lexicon,
        store: Store,
        artists: DataFrame | None = None,
        spelled_alike: bool = False,
    ):
        require_columns(entries, ENTRY_COLUMNS, "the entries table")
        self.entries = entries
        self.artists = entries if artists is None else artists
        self.lexicon = lexicon
        self.spelled_alike = spelled_alike
        self.shared = store
        self.store = store.folder("spelled_alike") if spelled_alike else store

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        spelled_alike: bool = False,
    ) -> "NameStages":
        entries = read_table(spark, data_dir, "playlist_entries")
        return cls(
            entries,
            Lexicon(spark, data_dir),
            Store(spark, output_dir),
            spelled_alike=spelled_alike,
        )

    def homogenized(self) -> DataFrame:
        return self.shared.stage(
            "names_homogenized",
            lambda: names.homogenize(
                names.count_names(self.entries), self.lexicon.lemmas
            ),
        )

    def known(self) -> DataFrame:
        if self.spelled_alike:
            return names.homogenized_known_names(self.artists, self.lexicon.lemmas)
        return names.known_names(self.artists)

    def flagged(self) -> DataFrame:
        lexicon = self.lexicon
        return self.store.stage(
            "names_flagged",
            lambda: names.flag_contextual(
                self.homogenized(), self.known(), lexicon.entities, lexicon.word_pos
            ),
        )

    def filtered(self) -> DataFrame:
        return self.store.stage(
            "names_filtered",
            lambda: names.drop_stop_words(self.flagged(), self.lexicon.stop_words),
        )

    def expanded(self) -> DataFrame:
        return self.store.stage(
            "names_expanded",
            lambda: names.add_expanded_features(
                self.filtered(), self.lexicon.relations
            ),
        )

    def processed_entries(
        self, entries_by_name: KeyedFacts | None = None, **options
    ) -> DataFrame:
        """Return the enriched entries. Pass ``entries_by_name`` to reuse entries already partitioned by name."""
        entries = entries_by_name or self.entries
        return self.store.stage(
            "processed_entries",
            lambda: names.enrich(entries, self.expanded()),
            **options
        )


def homogenize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise playlist names by lowercasing, stripping punctuation and lemmatising."""
    distinct_names = names.count_names(
        read_table(spark, data_dir, "playlist_entries")
    ).select("playlistname")
    return names.homogenize(distinct_names, Lexicon(spark, data_dir).lemmas)


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist and genre names that mark a playlist as non-contextual."""
    return names.known_names(read_table(spark, data_dir, "playlist_entries"))


def flag_contextual_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spelled_alike: bool = False,
) -> DataFrame:
    """Flag whether each playlist name describes a listening context, with a reason code.

    With ``spelled_alike``, artists and genres are homogenised like the playlist names before matching.
    """
    flagged = NameStages.open(spark, data_dir, output_dir, spelled_alike).flagged()
    return flagged.select("playlistname", "is_contextual", "reason")


def artist_genre_name_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the names that match a homogenised artist or genre, flagging those that literal matching misses."""
    stages = NameStages.open(spark, data_dir, output_dir)
    known_names = names.homogenized_known_names(stages.artists, stages.lexicon.lemmas)
    flagged, known_names = run_concurrently(
        spark, stages.flagged, lambda: materialize(known_names)
    )
    matches = lookup(
        flagged,
        known_names.withColumnRenamed("name", "homogenized_playlist"),
        ["homogenized_playlist"],
    )
    audit_columns = ["n_artists", "is_genre", "n_entries", "is_contextual AS is_missed"]
    return matches.selectExpr("playlistname", "homogenized_playlist", *audit_columns)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove general and music-specific stop words from the homogenised names."""
    homogenized = homogenize_names(spark, data_dir).drop("normalized")
    filtered = names.drop_stop_words(homogenized, Lexicon(spark, data_dir).stop_words)
    return filtered.select("playlistname", "filtered_playlist")


def expand_name_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand contextual names with synonyms and hypernyms, so that related names share terms."""
    stages = NameStages.open(spark, data_dir, output_dir)
    return names.build_expansions(stages.filtered(), stages.lexicon.relations)


def enrich_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spelled_alike: bool = False,
) -> DataFrame:
    """Join the homogenised, flagged, filtered and expanded name to each entry and save as ``processed_entries``."""
    return NameStages.open(
        spark, data_dir, output_dir, spelled_alike
    ).processed_entries()


def distinct_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate entries into distinct contexts, with name and entry counts for each."""
    return names.aggregate_contexts(
        NameStages.open(spark, data_dir, output_dir).expanded()
    )


def top_contexts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` contexts by entry count."""
    contexts = distinct_contexts(spark, data_dir, output_dir)
    ranked = top_n_rows(contexts, [desc("n_entries"), "expanded_features"], n)
    return ranked.select("rank", "expanded_features", "n_entries")
