"""DuckDB reference queries that tests compare the export ingestion jobs against."""

from earshot.plans.names_sql import unicode_lower_sql

_IS_BLANK_OR_HEADER = (
    """translate(line, ' "', '') IN ('', 'user_id,artistname,trackname,playlistname')"""
)

_REPAIRED_CTE = """
repaired AS (
    SELECT *, array_to_string(list_transform(
        string_split(replace(line, repeat('"', 3), '"'), ','),
        lambda piece: CASE WHEN length(piece) <= 2 THEN piece
                           ELSE piece[1] || replace(piece[2:-2], '"', '""') || piece[-1] END), ',') AS repaired
    FROM export_lines
)"""

HEALED_CTES = f"""{_REPAIRED_CTE},
split AS (
    SELECT *,
        regexp_full_match(repaired || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)+') AS is_sound,
        list_transform(
            regexp_extract_all(repaired || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda raw: CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END) AS f
    FROM repaired
),
healed AS (
    SELECT line_id, exported_at, nullif(f[1], '') AS user_id, nullif(f[2], '') AS artistname,
        nullif(CASE WHEN len(f) = 5 THEN f[3] || ',' || f[4] ELSE f[3] END, '') AS trackname,
        nullif(CASE WHEN len(f) = 5 THEN f[5] ELSE f[4] END, '') AS playlistname,
        CASE WHEN {_IS_BLANK_OR_HEADER} THEN 'skipped' WHEN NOT is_sound OR len(f) > 5 THEN 'rejected'
             WHEN len(f) = 5 THEN 'healed' WHEN len(f) = 4 THEN 'clean' ELSE 'padded' END AS outcome
    FROM split
),
kept AS (SELECT * EXCLUDE (exported_at) FROM healed WHERE outcome NOT IN ('skipped', 'rejected'))"""

_LENIENT_CTES = f"""
split AS (
    SELECT list_transform(
        regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"(?:[^",][^,]*)?|"(?s:.*)|[^,]*),', 1),
        lambda raw: nullif(CASE WHEN raw[1] = '"'
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                 || regexp_extract(raw, '(?s)^"(?:[^"]|"")*"?(.*)', 1)
            ELSE raw END, '')) AS f
    FROM export_lines WHERE NOT {_IS_BLANK_OR_HEADER}
),
lenient AS (
    SELECT f[1] AS user_id, f[2] AS artist_name, f[3] AS track_name, f[4] AS playlistname FROM split WHERE len(f) <= 4
)"""

REPAIRED_LINES_SQL = f"WITH {_REPAIRED_CTE} SELECT line_id, repaired, repaired <> line AS changed FROM repaired"

HEALED_ENTRIES_SQL = f"WITH {HEALED_CTES} SELECT * EXCLUDE (line_id) FROM kept"

LENIENT_ENTRIES_SQL = f"WITH {_LENIENT_CTES} SELECT * FROM lenient"

MERGED_ENTRIES_SQL = f"""
WITH {HEALED_CTES}
SELECT *, false AS is_new FROM playlist_entries
UNION ALL
SELECT *, true FROM (SELECT user_id, artistname, trackname, playlistname FROM kept EXCEPT FROM playlist_entries)
"""

_TRIM_PATTERN = r"'^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$'"

CATALOG_OVERLAP_SQL = f"""
WITH {_LENIENT_CTES},
keys AS (
    SELECT side, regexp_replace({unicode_lower_sql("artist_name")}, {_TRIM_PATTERN}, '', 'g') AS artist,
        regexp_replace({unicode_lower_sql("track_name")}, {_TRIM_PATTERN}, '', 'g') AS track, count(*) AS n
    FROM (SELECT 'export' AS side, artist_name, track_name FROM lenient
          UNION ALL SELECT 'catalog', artist_name, track_name FROM track_catalog)
    GROUP BY ALL
),
shared AS (
    SELECT e.n * c.n AS pairs FROM keys e JOIN keys c
    ON e.side = 'export' AND c.side = 'catalog'
        AND e.artist IS NOT DISTINCT FROM c.artist AND e.track IS NOT DISTINCT FROM c.track
)
SELECT coalesce(sum(n) FILTER (side = 'export'), 0)::BIGINT AS export_rows,
    coalesce(sum(n) FILTER (side = 'catalog'), 0)::BIGINT AS catalog_rows,
    count(*) FILTER (side = 'export') AS export_keys, count(*) FILTER (side = 'catalog') AS catalog_keys,
    (SELECT count(*) FROM shared) AS shared_keys, (SELECT coalesce(sum(pairs), 0)::BIGINT FROM shared) AS overlap_rows
FROM keys
"""
