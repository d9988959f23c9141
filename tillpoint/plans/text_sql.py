"""DuckDB statements of the page and newsgroup jobs."""

PAGES_CTE = r"""
page_fields AS (SELECT line_no, string_split(line, chr(9)) AS f FROM page_train_lines),
page_text AS (
  SELECT line_no, f,
         list_transform(f, lambda x: nullif(replace(x[2:-2], '""', '"'), '?')) AS v
  FROM page_fields
  WHERE len(f) = 15 AND list_bool_and(list_transform(f, lambda x: len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')))),
page_typed AS (
  SELECT line_no, v[1] AS url,
         CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS urlid,
         v[3] AS boilerplate, v[4] AS category,
         {doubles},
         CASE WHEN regexp_full_match(v[11], '[+-]?[0-9]+') THEN TRY_CAST(v[11] AS INTEGER) END AS is_news,
         CASE WHEN regexp_full_match(v[12], '[+-]?[0-9]+') THEN TRY_CAST(v[12] AS INTEGER) END AS num_links,
         CASE WHEN regexp_full_match(v[13], '[+-]?[0-9]+') THEN TRY_CAST(v[13] AS INTEGER) END AS url_words,
         {spell},
         CASE WHEN regexp_full_match(v[15], '[+-]?[0-9]+') THEN TRY_CAST(v[15] AS INTEGER) END AS label,
         v
  FROM page_text),
pages AS (
  SELECT line_no, url, urlid, boilerplate, category, category_score, avg_link_size, link_ratio,
         compression_ratio, html_ratio, image_ratio, is_news, num_links, url_words,
         spelling_error_ratio, label
  FROM page_typed
  WHERE (v[2] IS NULL OR urlid IS NOT NULL) AND (v[5] IS NULL OR category_score IS NOT NULL)
    AND (v[6] IS NULL OR avg_link_size IS NOT NULL) AND (v[7] IS NULL OR link_ratio IS NOT NULL)
    AND (v[8] IS NULL OR compression_ratio IS NOT NULL) AND (v[9] IS NULL OR html_ratio IS NOT NULL)
    AND (v[10] IS NULL OR image_ratio IS NOT NULL) AND (v[11] IS NULL OR is_news IS NOT NULL)
    AND (v[12] IS NULL OR num_links IS NOT NULL) AND (v[13] IS NULL OR url_words IS NOT NULL)
    AND (v[14] IS NULL OR spelling_error_ratio IS NOT NULL) AND (v[15] IS NULL OR label IS NOT NULL))
"""

_DOUBLE = ("CASE WHEN regexp_full_match(v[{i}], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "AND isfinite(TRY_CAST(v[{i}] AS DOUBLE)) THEN TRY_CAST(v[{i}] AS DOUBLE) END AS {name}")

PAGES_CTE = PAGES_CTE.replace("{doubles}", ",\n         ".join(
    _DOUBLE.format(i=i, name=n) for i, n in [
        (5, "category_score"), (6, "avg_link_size"), (7, "link_ratio"), (8, "compression_ratio"),
        (9, "html_ratio"), (10, "image_ratio")])).replace(
    "{spell}", _DOUBLE.format(i=14, name="spelling_error_ratio"))

PAGE_TRAIN_INGEST_SQL = "WITH " + PAGES_CTE + "SELECT * FROM pages"

PAGE_CATEGORY_LABEL_RATES_SQL = "WITH " + PAGES_CTE + """
SELECT category, count(*)::BIGINT AS pages, count(*) FILTER (WHERE label = 1)::BIGINT AS evergreen,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM pages WHERE label IS NOT NULL GROUP BY category"""

POSTS_CTE = r"""
posts AS (
  SELECT split_part(path, '/', 1) AS split, split_part(path, '/', 2) AS newsgroup,
         split_part(path, '/', 3) AS doc_id, raw,
         CASE WHEN strpos(raw, chr(10) || chr(10)) > 0
              THEN raw[strpos(raw, chr(10) || chr(10)) + 2:] ELSE '' END AS body
  FROM newsgroup_posts)
"""

NEWSGROUP_SPLIT_COUNTS_SQL = "WITH " + POSTS_CTE + """
SELECT split, newsgroup, count(*)::BIGINT AS posts, avg(length(body)) AS avg_body_chars
FROM posts GROUP BY 1, 2"""

NEWSGROUP_CROSSPOSTS_SQL = "WITH " + POSTS_CTE + """
SELECT split, doc_id, list_sort(list(DISTINCT newsgroup)) AS newsgroups,
       count(DISTINCT raw) = 1 AS identical
FROM posts GROUP BY 1, 2 HAVING count(DISTINCT newsgroup) > 1"""

NEWSGROUP_TERM_COUNTS_SQL = "WITH " + POSTS_CTE + """
SELECT newsgroup, rank::INTEGER AS rank, term, occurrences FROM (
  SELECT newsgroup, term, occurrences,
         row_number() OVER (PARTITION BY newsgroup ORDER BY occurrences DESC, term) AS rank
  FROM (SELECT newsgroup, term, count(*)::BIGINT AS occurrences
        FROM (SELECT newsgroup, lower(unnest(regexp_extract_all(body, '[A-Za-z]+'))) AS term FROM posts)
        GROUP BY 1, 2))
WHERE rank <= 20"""

NEWSGROUP_SIMILAR_POSTS_SQL = "WITH " + POSTS_CTE + """,
counts AS (
  SELECT split = 'train' AS indexed, newsgroup || '/' || doc_id AS id, term, count(*) AS tf
  FROM (SELECT *, lower(unnest(regexp_extract_all(body, '[A-Za-z]+'))) AS term FROM posts) GROUP BY 1, 2, 3),
weighted AS (
  SELECT c.*, tf * ln(((SELECT count(*) FROM posts WHERE split = 'train') + 1.0) / (df + 1)) AS w
  FROM counts c JOIN (SELECT term, count(*) AS df FROM counts WHERE indexed GROUP BY term) USING (term)),
lengths AS (SELECT indexed, id, sqrt(sum(w * w)) AS len FROM weighted GROUP BY 1, 2),
pairs AS (
  SELECT q.id, t.id AS other, sum(q.w * t.w) AS product
  FROM weighted q JOIN weighted t ON q.term = t.term AND NOT q.indexed AND t.indexed GROUP BY 1, 2),
scored AS (
  SELECT p.id, other, product / (a.len * b.len) AS similarity
  FROM pairs p JOIN lengths a ON a.id = p.id AND NOT a.indexed JOIN lengths b ON b.id = other AND b.indexed
  WHERE product > 0)
SELECT split_part(id, '/', 1) AS newsgroup, split_part(id, '/', 2) AS doc_id,
       row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, other)::INTEGER AS rank,
       split_part(other, '/', 1) AS similar_newsgroup, split_part(other, '/', 2) AS similar_doc_id, similarity
FROM scored QUALIFY rank <= 5"""
