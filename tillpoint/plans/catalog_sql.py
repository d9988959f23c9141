"""DuckDB statements of the genre lookup and catalog jobs, over views
``genre_lines`` and ``catalog_lines``."""

GENRE_LINES_FIRST_SQL = "SELECT line FROM genre_lines ORDER BY line_no LIMIT 1"

GENRE_LINES_TAKE_SQL = "SELECT line_no, line FROM genre_lines ORDER BY line_no LIMIT 5"

GENRE_PAIRS_CTE = """
pairs AS (
  SELECT line_no, string_split(line, '|')[2] AS key, string_split(line, '|')[1] AS value
  FROM genre_lines WHERE line <> '' AND len(string_split(line, '|')) >= 2),
lookup AS (SELECT key, arg_max(value, line_no) AS value FROM pairs GROUP BY key)
"""

GENRE_LOOKUP_PAIRS_SQL = "WITH " + GENRE_PAIRS_CTE + "SELECT * FROM pairs"

GENRE_LOOKUP_SQL = "WITH " + GENRE_PAIRS_CTE + "SELECT * FROM lookup"

CATALOG_FIRST_LINE_SQL = "SELECT line FROM catalog_lines ORDER BY line_no LIMIT 1"

CATALOG_CTE = r"""
split_catalog AS (SELECT line_no, string_split(line, '|') AS f FROM catalog_lines),
valid_catalog AS (
  SELECT line_no, f[1]::BIGINT AS item_id, f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
              THEN try_strptime(f[3], '%d-%b-%Y')::DATE END AS release_date,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
              THEN try_strptime(f[4], '%d-%b-%Y')::DATE END AS video_release_date,
         nullif(f[5], '') AS url,
         [i FOR i IN range(24) IF f[i + 6] = '1']::INTEGER[] AS genre_ids
  FROM split_catalog
  WHERE len(f) = 29 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) > 0
    AND len(list_filter(f[6:29], lambda x: x NOT IN ('0', '1'))) = 0),
items AS (
  SELECT item_id, arg_max(title, line_no) AS title, arg_max(release_date, line_no) AS release_date,
         arg_max(video_release_date, line_no) AS video_release_date, arg_max(url, line_no) AS url,
         arg_max(genre_ids, line_no) AS genre_ids
  FROM valid_catalog GROUP BY item_id)
"""

CATALOG_INGEST_SQL = "WITH " + CATALOG_CTE + "SELECT * FROM items"

CATALOG_GENRES_SQL = "WITH " + GENRE_PAIRS_CTE + "," + CATALOG_CTE + """
SELECT i.item_id, i.title,
       coalesce((SELECT list(l.value ORDER BY g.id) FROM unnest(i.genre_ids) g(id)
                 JOIN lookup l ON l.key = g.id::VARCHAR), []::VARCHAR[]) AS genre_names
FROM items i"""

GENRE_ITEM_COUNTS_SQL = "WITH " + GENRE_PAIRS_CTE + "," + CATALOG_CTE + """
SELECT g.genre_id, l.value AS genre_name, g.items FROM (
  SELECT genre_id, count(*)::BIGINT AS items FROM (SELECT unnest(genre_ids) AS genre_id FROM items)
  GROUP BY genre_id) g LEFT JOIN lookup l ON l.key = g.genre_id::VARCHAR"""

CATALOG_RELEASE_YEAR_COUNTS_SQL = "WITH " + CATALOG_CTE + """
SELECT year(release_date)::INTEGER AS year, count(*)::BIGINT AS items FROM items GROUP BY 1"""
