-- People whose earliest dated credited title falls in each year.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst HAVING year IS NOT NULL
), debut AS (
  SELECT p.nconst, min(y.year) AS year FROM pairs p JOIN years y ON y.tconst = p.tconst GROUP BY p.nconst
)
SELECT year, count(*) AS newcomers FROM debut GROUP BY year
