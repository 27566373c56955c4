-- First and last parsed start year over each person's credited titles.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), years AS (
  SELECT tconst, TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS y
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
), spans AS (
  SELECT tconst, min(y) AS lo, max(y) AS hi FROM years WHERE y IS NOT NULL GROUP BY tconst
)
SELECT p.nconst, min(lo) AS first_year, max(hi) AS last_year, max(hi) - min(lo) + 1 AS span_years,
       count(*) AS dated_titles
FROM pairs p JOIN spans s ON s.tconst = p.tconst GROUP BY p.nconst
