-- Distinct titles per parsed start year and title type.
WITH t AS (
  SELECT DISTINCT tconst,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS start_year,
         CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
)
SELECT start_year, title_type, count(*) AS titles FROM t GROUP BY start_year, title_type
