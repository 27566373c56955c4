-- The most credited person or people of each year.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst HAVING year IS NOT NULL
), per AS (
  SELECT y.year, p.nconst, count(*) AS titles FROM pairs p JOIN years y ON y.tconst = p.tconst GROUP BY y.year, p.nconst
)
SELECT year, nconst, titles FROM per
WHERE titles = (SELECT max(titles) FROM per q WHERE q.year = per.year)
