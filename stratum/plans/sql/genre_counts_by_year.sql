-- Distinct titles per parsed start year of the row and genre.
WITH t AS (
  SELECT DISTINCT tconst,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS start_year,
         unnest(list_filter(string_split(CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END, ','), lambda x: x <> '')) AS genre
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
)
SELECT start_year, genre, count(*) AS titles FROM t GROUP BY start_year, genre
