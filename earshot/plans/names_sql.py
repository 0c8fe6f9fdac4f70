"""DuckDB reference queries that tests compare the playlist name jobs against."""

from earshot.operators.names import GENRES, MUSIC_STOP_WORDS

_WHITESPACE_CHARS = r"\p{Z}\t-\r\x85"


def unicode_lower_sql(expr: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's ``lower`` does not handle final sigma or dotted capital I."""
    final_sigma = rf"regexp_replace({expr}, '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def _source_ctes(
    entries: str = "playlist_entries", artists: str = "playlist_entries"
) -> str:
    return f"named_entries AS (FROM {entries}), artist_entries AS (FROM {artists})"


_HOMOGENIZED_CTES = rf"""
stripped AS (
    SELECT playlistname, count(*) AS n_entries,
        regexp_replace({unicode_lower_sql("playlistname")}, '[^\p{{L}}\p{{N}}_{_WHITESPACE_CHARS}]', '', 'g') AS text
    FROM named_entries WHERE playlistname IS NOT NULL GROUP BY playlistname
),
normalized AS (
    SELECT *, CASE WHEN regexp_full_match(text, 'nan|[{_WHITESPACE_CHARS}]*') THEN '' ELSE text END AS normalized,
        regexp_extract_all(normalized, '[^{_WHITESPACE_CHARS}]+') AS forms
    FROM stripped
),
name_words AS (
    SELECT playlistname, place, coalesce(lemma, form) AS word
    FROM (SELECT playlistname, unnest(forms) AS form, generate_subscripts(forms, 1) AS place FROM normalized)
    LEFT JOIN lemmas USING (form)
),
homogenized AS (
    SELECT playlistname, n_entries, normalized,
        coalesce(string_agg(word, ' ' ORDER BY place), '') AS homogenized_playlist
    FROM normalized LEFT JOIN name_words USING (playlistname) GROUP BY ALL
),
filtered AS (
    SELECT playlistname, coalesce(string_agg(word, ' ' ORDER BY place), '') AS filtered_playlist
    FROM normalized LEFT JOIN (
        FROM name_words WHERE word NOT IN (SELECT word FROM stop_words) AND word NOT IN {MUSIC_STOP_WORDS}
    ) USING (playlistname) GROUP BY ALL
)"""

_KNOWN_NAMES_CTE = f"""
known AS (
    SELECT name, bool_or(is_artist) AS is_artist, bool_or(NOT is_artist) AS is_genre
    FROM (SELECT {unicode_lower_sql("artistname")} AS name, true AS is_artist FROM artist_entries WHERE artistname IS NOT NULL
          UNION ALL SELECT unnest({list(GENRES)}), false)
    GROUP BY name
)"""

_FLAGGED_CTES = f"""{_HOMOGENIZED_CTES}, {_KNOWN_NAMES_CTE},
dominated AS (
    SELECT playlistname,
        first(phrase ORDER BY strpos(' ' || homogenized_playlist || ' ', ' ' || phrase || ' '), length(phrase) DESC)
            AS phrase
    FROM homogenized JOIN name_words USING (playlistname) JOIN entities ON word = split_part(phrase, ' ', 1)
    WHERE label IN ('PERSON', 'ORG', 'WORK_OF_ART') AND 5 * length(phrase) >= 4 * length(homogenized_playlist)
        AND contains(' ' || homogenized_playlist || ' ', ' ' || phrase || ' ')
    GROUP BY playlistname
),
rescued AS (
    SELECT playlistname FROM (SELECT playlistname, unnest(string_split(phrase, ' ')) AS word FROM dominated)
    JOIN word_pos USING (word) WHERE pos IN ('ADJ', 'VERB')
),
flagged AS (
    SELECT playlistname, n_entries, homogenized_playlist,
        CASE WHEN homogenized_playlist = '' THEN 'empty'
             WHEN homogenized_playlist IN (SELECT name FROM known) THEN 'known'
             WHEN phrase IS NULL THEN 'plain'
             WHEN playlistname IN (FROM rescued) THEN 'rescued' ELSE 'entity' END AS reason
    FROM homogenized LEFT JOIN dominated USING (playlistname)
),
flags AS (SELECT *, reason IN ('plain', 'rescued') AS is_contextual FROM flagged)"""

_ENRICHED_CTES = f"""{_FLAGGED_CTES},
wanted AS (SELECT DISTINCT filtered_playlist FROM filtered JOIN flags USING (playlistname) WHERE is_contextual),
own_words AS (
    SELECT filtered_playlist, unnest(string_split(filtered_playlist, ' ')) AS word
    FROM wanted WHERE filtered_playlist <> ''
),
phrases AS (
    SELECT filtered_playlist, word AS phrase FROM own_words
    UNION SELECT filtered_playlist, replace(related, '_', ' ') FROM own_words JOIN relations USING (word)
),
expanded AS (
    SELECT filtered_playlist, coalesce(string_agg(phrase, ' ' ORDER BY phrase), '') AS expanded_features,
        count(phrase)::INT AS n_phrases
    FROM wanted LEFT JOIN phrases USING (filtered_playlist) GROUP BY ALL
),
enriched AS (
    SELECT user_id, artistname, trackname, playlistname, coalesce(homogenized_playlist, '') AS homogenized_playlist,
        coalesce(is_contextual, false) AS is_contextual, coalesce(f.filtered_playlist, '') AS filtered_playlist,
        expanded_features
    FROM named_entries LEFT JOIN flags USING (playlistname) LEFT JOIN filtered f USING (playlistname)
    LEFT JOIN expanded x ON x.filtered_playlist = coalesce(f.filtered_playlist, '')
),
entry_contexts AS (
    SELECT expanded_features, count(DISTINCT playlistname) AS n_names, count(*) AS n_entries
    FROM enriched WHERE is_contextual GROUP BY ALL
)"""


def enriched_ctes(entries: str, artists: str) -> str:
    """Build the CTEs that define ``enriched`` for ``entries``, matching names against the artists in ``artists``."""
    return f"{_source_ctes(entries, artists)}, {_ENRICHED_CTES}"


FLAGGED_CTES = f"{_source_ctes()}, {_FLAGGED_CTES}"

ENRICHED_CTES = f"{_source_ctes()}, {_ENRICHED_CTES}"

HOMOGENIZED_NAMES_SQL = f"WITH {FLAGGED_CTES} SELECT playlistname, normalized, homogenized_playlist FROM homogenized"

KNOWN_ENTITIES_SQL = f"WITH {FLAGGED_CTES} SELECT * FROM known"

NAME_FLAGS_SQL = (
    f"WITH {FLAGGED_CTES} SELECT playlistname, is_contextual, reason FROM flags"
)

_ARTISTS_AND_GENRES = f"(SELECT artistname AS playlistname FROM playlist_entries UNION SELECT unnest({list(GENRES)}))"

NAME_AUDIT_SQL = f"""
WITH spelled AS (
    WITH {_source_ctes(_ARTISTS_AND_GENRES)}, {_HOMOGENIZED_CTES}
    SELECT homogenized_playlist, count(*) FILTER (playlistname IN (SELECT artistname FROM artist_entries)) AS n_artists,
        bool_or(playlistname IN {GENRES}) AS is_genre
    FROM homogenized WHERE homogenized_playlist <> '' GROUP BY ALL
), names AS (WITH {FLAGGED_CTES} FROM flags)
SELECT playlistname, homogenized_playlist, n_artists, is_genre, n_entries, is_contextual AS is_missed
FROM names JOIN spelled USING (homogenized_playlist)
"""

FILTERED_NAMES_SQL = f"WITH {FLAGGED_CTES} SELECT * FROM filtered"

EXPANDED_NAMES_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM expanded"

ENRICHED_ENTRIES_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM enriched"

DISTINCT_CONTEXTS_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM entry_contexts"

TOP_CONTEXTS_SQL = f"""
WITH {ENRICHED_CTES}
SELECT (row_number() OVER (ORDER BY n_entries DESC, expanded_features))::INT AS rank, expanded_features, n_entries
FROM entry_contexts QUALIFY rank <= 10
"""
