-- Present year texts that do not parse as whole integers, with occurrences.
WITH cells AS (
  SELECT 'title_basics' AS table_name, 'startYear' AS column_name, startYear AS value FROM title_basics
  UNION ALL SELECT 'title_basics', 'endYear', endYear FROM title_basics
  UNION ALL SELECT 'name_basics', 'birthYear', birthYear FROM name_basics
  UNION ALL SELECT 'name_basics', 'deathYear', deathYear FROM name_basics
)
SELECT table_name, column_name, value, count(*) AS occurrences
FROM cells
WHERE value IS NOT NULL AND value NOT IN ('\N', 'none')
  AND TRY_CAST(NULLIF(regexp_extract(value, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL
GROUP BY table_name, column_name, value
