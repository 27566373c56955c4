-- Share of titles with each genre among the titles of the ten years ending in each year.
WITH years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst HAVING year IS NOT NULL
), tg AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND genres NOT IN ('\N', 'none')
), span AS (
  SELECT unnest(generate_series(min(year), max(year))) AS y FROM years
), all10 AS (
  SELECT s.y, count(*) AS all_10y FROM span s JOIN years t ON t.year BETWEEN s.y - 9 AND s.y GROUP BY s.y
), g10 AS (
  SELECT s.y, g.genre, count(*) AS titles_10y
  FROM span s JOIN years t ON t.year BETWEEN s.y - 9 AND s.y JOIN tg g ON g.tconst = t.tconst
  GROUP BY s.y, g.genre
)
SELECT CAST(g.y AS INTEGER) AS year, g.genre, g.titles_10y, a.all_10y, g.titles_10y / a.all_10y AS share
FROM g10 g JOIN all10 a ON a.y = g.y
