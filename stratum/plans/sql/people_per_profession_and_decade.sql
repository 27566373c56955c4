-- Distinct credited people per listed profession and decade of their credited titles.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst HAVING year IS NOT NULL
), active AS (
  SELECT DISTINCT p.nconst, CAST(y.year - (((y.year % 10) + 10) % 10) AS INTEGER) AS decade
  FROM pairs p JOIN years y ON y.tconst = p.tconst
), professions AS (
  SELECT DISTINCT nconst, unnest(list_filter(string_split(primaryProfession, ','), lambda x: x <> '')) AS profession
  FROM name_basics WHERE nconst NOT IN ('\N', 'none') AND primaryProfession NOT IN ('\N', 'none')
)
SELECT f.profession, a.decade, count(*) AS people
FROM active a JOIN professions f ON f.nconst = a.nconst GROUP BY f.profession, a.decade
