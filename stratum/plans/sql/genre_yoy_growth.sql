-- Titles per genre and year, against the previous year.
WITH years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst HAVING year IS NOT NULL
), tg AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND genres NOT IN ('\N', 'none')
), c AS (
  SELECT g.genre, y.year, count(*) AS titles FROM tg g JOIN years y ON y.tconst = g.tconst GROUP BY g.genre, y.year
)
SELECT c.genre, c.year, c.titles, coalesce(p.titles, 0) AS prev_titles,
       CASE WHEN coalesce(p.titles, 0) = 0 THEN NULL ELSE (c.titles - p.titles) / p.titles END AS growth
FROM c LEFT JOIN c p ON p.genre = c.genre AND p.year = c.year - 1
