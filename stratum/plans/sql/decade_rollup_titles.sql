-- Distinct titles at every grouping level of (title type, decade, adult flag).
WITH t AS (
  SELECT DISTINCT tconst,
         CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS y,
         coalesce(isAdult = '1', false) AS is_adult
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
), d AS (
  SELECT tconst, title_type, CAST(y - (((y % 10) + 10) % 10) AS INTEGER) AS decade, is_adult FROM t
)
SELECT title_type, decade, is_adult, CAST(GROUPING(title_type, decade, is_adult) AS INTEGER) AS level,
       count(DISTINCT tconst) AS titles
FROM d GROUP BY CUBE (title_type, decade, is_adult)
