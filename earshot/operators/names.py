"""Transform playlist names into context texts.

Each step operates on distinct names, which are far fewer than entries, and uses joins for lexicon
lookups. Each step preserves its input columns and appends new ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    length,
    posexplode_outer,
    when,
)

from earshot.functions.text import concat_words_in_order, normalize_name, split_words
from earshot.operators.joins import KeyedFacts, lookup
from earshot.runtime import checkpoint, create_local_dataframe, repartition_by_key

# A playlist named after a genre describes its music, not a listening context.
GENRES = (
    "classical",
    "country",
    "dance",
    "edm",
    "hip hop",
    "house",
    "indie",
    "jazz",
    "metal",
    "pop",
    "r&b",
    "rap",
    "rock",
    "techno",
)

# Common words in playlist names that carry no information about the listening context.
MUSIC_STOP_WORDS = (
    "bangers",
    "best",
    "classics",
    "collection",
    "compilation",
    "essentials",
    "favorites",
    "favourites",
    "greatest",
    "hits",
    "mix",
    "mixtape",
    "music",
    "part",
    "playlist",
    "pt",
    "song",
    "songs",
    "tape",
    "top",
    "track",
    "tracks",
    "vol",
    "volume",
)

# A name is non-contextual if an entity of one of these types covers at least this percentage of its characters.
ENTITY_TYPES = ("PERSON", "ORG", "WORK_OF_ART")
DOMINANT_PERCENT = 80
# Entities containing one of these parts of speech are exempt, since they may describe a mood or an activity.
DESCRIPTIVE_POS_TAGS = ("ADJ", "VERB")

# Columns joined onto each entry by playlist name.
ENRICHMENT_COLUMNS = (
    "homogenized_playlist",
    "is_contextual",
    "filtered_playlist",
    "expanded_features",
)


def count_names(entries: DataFrame) -> DataFrame:
    """Return ``playlistname, n_entries`` for each distinct non-null name."""
    return (
        entries.filter("playlistname IS NOT NULL")
        .groupBy("playlistname")
        .agg(count("*").alias("n_entries"))
    )


def _explode_words(names: DataFrame, text_column: str) -> DataFrame:
    return names.select(
        "*", posexplode_outer(split_words(text_column)).alias("position", "word")
    )


def homogenize(names: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``normalized`` (lower case, no punctuation) and ``homogenized_playlist`` (its lemmatised form)."""
    normalized_df = names.withColumn("normalized", normalize_name("playlistname"))
    return (
        _explode_words(normalized_df, "normalized")
        .join(lemmas.selectExpr("form AS word", "lemma"), "word", "left")
        .groupBy(*normalized_df.columns)
        .agg(
            concat_words_in_order("position", coalesce("lemma", "word")).alias(
                "homogenized_playlist"
            )
        )
    )


def known_names(entries: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Return ``name, is_artist, is_genre`` for every lower-cased artist name and every genre."""
    artists_df = entries.filter("artistname IS NOT NULL").selectExpr(
        "lower(artistname) AS name", "true AS artist"
    )
    genres_df = create_local_dataframe(
        entries.sparkSession,
        [(genre, False) for genre in genres],
        "name string, artist boolean",
    )
    return (
        artists_df.unionByName(genres_df)
        .groupBy("name")
        .agg(
            expr("bool_or(artist) AS is_artist"),
            expr("bool_or(NOT artist) AS is_genre"),
        )
    )


def homogenized_known_names(
    entries: DataFrame, lemmas: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return ``name, n_artists, is_genre`` for artists and genres normalised with ``homogenize``.

    Homogenising strips punctuation and plurals, so 'R&B' or 'The Strokes' only match if homogenised too.
    """
    artists_df = entries.filter("artistname IS NOT NULL").selectExpr(
        "artistname AS playlistname", "true AS artist"
    )
    genres_df = create_local_dataframe(
        entries.sparkSession,
        [(genre, False) for genre in genres],
        "name string, artist boolean",
    )
    return (
        homogenize(artists_df.distinct().union(genres_df), lemmas)
        .filter("homogenized_playlist != ''")
        .groupBy(col("homogenized_playlist").alias("name"))
        .agg(
            count_if("artist").alias("n_artists"),
            expr("bool_or(NOT artist) AS is_genre"),
        )
    )


def _named_entities(entities: DataFrame, word_pos: DataFrame) -> DataFrame:
    """Return ``phrase, descriptive`` for each person, organisation or work of art."""
    descriptive_words_df = (
        word_pos.filter(col("pos").isin(*DESCRIPTIVE_POS_TAGS))
        .select("word", "pos")
        .distinct()
    )
    return (
        _explode_words(
            entities.filter(col("label").isin(*ENTITY_TYPES)).select("phrase"), "phrase"
        )
        .join(descriptive_words_df, "word", "left")
        .groupBy("phrase")
        .agg(expr("bool_or(pos IS NOT NULL) AS descriptive"))
    )


def _dominant_ngrams(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Return ``playlistname, start, phrase`` for each word n-gram covering at least ``DOMINANT_PERCENT`` of its name.

    Names are skipped if even the longest entity phrase is too short to reach that threshold.
    """
    max_phrase_length = entities.select(F.max(length("phrase"))).scalar()
    return (
        names.selectExpr(
            "playlistname",
            "homogenized_playlist AS text",
            "length(homogenized_playlist) AS chars",
        )
        .withColumn(
            "needed", expr(f"CAST((chars * {DOMINANT_PERCENT}L + 99) DIV 100 AS INT)")
        )
        .filter(col("needed").between(1, max_phrase_length))
        .withColumn("start", expr("explode(sequence(0, chars - needed))"))
        .filter("start = 0 OR substr(text, start, 1) = ' '")
        .withColumn("stop", expr("explode(sequence(start + needed, chars))"))
        .filter("stop = chars OR substr(text, stop + 1, 1) = ' '")
        .selectExpr(
            "playlistname", "start", "substr(text, start + 1, stop - start) AS phrase"
        )
    )


def flag_contextual(
    names: DataFrame, known_df: DataFrame, entities: DataFrame, word_pos: DataFrame
) -> DataFrame:
    """Add ``reason`` and ``is_contextual`` to homogenised names.

    A name is non-contextual if it is 'empty', a 'known' artist or genre, or mostly a named 'entity'. It is
    contextual if none of these apply ('plain') or the entity contains a descriptive word ('rescued').
    If several entities dominate a name, the earliest is used, with ties going to the longest.
    """
    entity_matches_df = (
        _dominant_ngrams(names, entities)
        .join(_named_entities(entities, word_pos), "phrase")
        .groupBy("playlistname")
        .agg(expr("min_by(descriptive, struct(start, -length(phrase))) AS descriptive"))
    )
    known_df = checkpoint(
        known_df.selectExpr("name AS homogenized_playlist", "true AS is_known")
    )
    reason_sql = """CASE WHEN homogenized_playlist = '' THEN 'empty' WHEN is_known THEN 'known'
                     WHEN descriptive THEN 'rescued' WHEN NOT descriptive THEN 'entity' ELSE 'plain' END"""
    return (
        lookup(names, known_df, ["homogenized_playlist"], "left")
        .join(entity_matches_df, "playlistname", "left")
        .selectExpr(*names.columns, f"{reason_sql} AS reason")
        .withColumn("is_contextual", expr("reason IN ('plain', 'rescued')"))
    )


def drop_stop_words(
    names: DataFrame,
    stop_words: DataFrame,
    extra_stop_words: Sequence[str] = MUSIC_STOP_WORDS,
) -> DataFrame:
    """Add ``filtered_playlist``: the homogenised words, in order, without ``stop_words`` or ``extra_stop_words``."""
    stop_flags_df = stop_words.selectExpr("word", "true AS is_stop").distinct()
    content_word = when(
        col("is_stop").isNull() & ~col("word").isin(*extra_stop_words), col("word")
    )
    return (
        _explode_words(
            repartition_by_key(names, "playlistname"), "homogenized_playlist"
        )
        .join(stop_flags_df, "word", "left")
        .groupBy(*names.columns)
        .agg(concat_words_in_order("position", content_word).alias("filtered_playlist"))
    )


def build_expansions(names: DataFrame, relations: DataFrame) -> DataFrame:
    """Return ``filtered_playlist, expanded_features, n_phrases`` for each distinct filtered contextual name.

    The expanded text contains the name's words and their related phrases, sorted so it can be used as a key.
    """
    related_df = checkpoint(
        relations.groupBy("word").agg(
            expr("collect_set(replace(related, '_', ' ')) AS related")
        )
    )
    phrases_sql = "sort_array(array_distinct(flatten(collect_list(array_append(coalesce(related, array()), word)))))"
    contextual_df = names.filter("is_contextual").select("filtered_playlist").distinct()
    return (
        lookup(
            _explode_words(
                repartition_by_key(contextual_df, "filtered_playlist"),
                "filtered_playlist",
            ),
            related_df,
            ["word"],
            "left",
        )
        .groupBy("filtered_playlist")
        .agg(expr(f"array_compact({phrases_sql}) AS phrases"))
        .selectExpr(
            "filtered_playlist",
            "array_join(phrases, ' ') AS expanded_features",
            "size(phrases) AS n_phrases",
        )
    )


def add_expanded_features(names: DataFrame, relations: DataFrame) -> DataFrame:
    """Add ``expanded_features``. Non-contextual names inherit it from a contextual name with the same filtered words."""
    expansions_df = checkpoint(build_expansions(names, relations).drop("n_phrases"))
    return lookup(names, expansions_df, ["filtered_playlist"], "left").select(
        *names.columns, "expanded_features"
    )


def enrich(entries: DataFrame | KeyedFacts, names: DataFrame) -> DataFrame:
    """Join the ``ENRICHMENT_COLUMNS`` onto each entry by playlist name.

    A null name is treated as an empty name: it is non-contextual, but inherits an empty
    ``expanded_features`` string if any contextual name consists only of stop words.
    """
    keyed_entries = (
        entries
        if isinstance(entries, KeyedFacts)
        else KeyedFacts(entries, "playlistname")
    )
    empty_name_features = (
        names.filter("filtered_playlist = ''")
        .select(F.max("expanded_features"))
        .scalar()
    )
    return (
        keyed_entries.joined(names.select("playlistname", *ENRICHMENT_COLUMNS), "left")
        .table.fillna(
            {
                "homogenized_playlist": "",
                "is_contextual": False,
                "filtered_playlist": "",
            }
        )
        .withColumn(
            "expanded_features",
            coalesce(
                "expanded_features", when(isnull("playlistname"), empty_name_features)
            ),
        )
        .select(*keyed_entries.table.columns, *ENRICHMENT_COLUMNS)
    )


def aggregate_contexts(names: DataFrame) -> DataFrame:
    """Return ``expanded_features, n_names, n_entries`` for contextual names, grouped by expanded text."""
    return (
        names.filter("is_contextual")
        .groupBy("expanded_features")
        .agg(count("*").alias("n_names"), F.sum("n_entries").alias("n_entries"))
    )
