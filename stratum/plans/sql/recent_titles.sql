-- Title rows whose parsed start year is at least 2014 (reporting year 2024 minus ten).
WITH t AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS start_year
  FROM title_basics
)
SELECT tconst, start_year, 2014 AS threshold FROM t WHERE start_year >= 2014
