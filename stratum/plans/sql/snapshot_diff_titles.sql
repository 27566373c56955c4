-- Titles added, removed or changed between this month's and next month's dump, with the
-- columns whose distinct values changed.
WITH u AS (
  SELECT *, 1 AS side FROM (SELECT DISTINCT * FROM title_basics)
  UNION ALL
  SELECT *, 2 AS side FROM (SELECT DISTINCT * FROM title_basics_next)
), rows AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, bit_or(side) AS sides FROM u GROUP BY ALL
), per AS (
  SELECT tconst, bit_or(sides) AS present, max(CASE WHEN sides <> 3 THEN 1 ELSE 0 END) AS differs
  FROM rows GROUP BY tconst
), changes AS (
  SELECT tconst, CASE WHEN present = 2 THEN 'added' WHEN present = 1 THEN 'removed'
                      WHEN differs = 1 THEN 'changed' END AS change
  FROM per
), cells AS (
  SELECT tconst, 1 AS pos, 'titleType' AS name, titleType AS value, sides FROM rows
  UNION ALL SELECT tconst, 2 AS pos, 'primaryTitle' AS name, primaryTitle AS value, sides FROM rows
  UNION ALL SELECT tconst, 3 AS pos, 'originalTitle' AS name, originalTitle AS value, sides FROM rows
  UNION ALL SELECT tconst, 4 AS pos, 'isAdult' AS name, isAdult AS value, sides FROM rows
  UNION ALL SELECT tconst, 5 AS pos, 'startYear' AS name, startYear AS value, sides FROM rows
  UNION ALL SELECT tconst, 6 AS pos, 'endYear' AS name, endYear AS value, sides FROM rows
  UNION ALL SELECT tconst, 7 AS pos, 'runtimeMinutes' AS name, runtimeMinutes AS value, sides FROM rows
  UNION ALL SELECT tconst, 8 AS pos, 'genres' AS name, genres AS value, sides FROM rows
), vals AS (
  SELECT tconst, pos, name, value, bit_or(sides) AS s FROM cells GROUP BY tconst, pos, name, value
), diffcols AS (
  SELECT tconst, list(name ORDER BY pos) AS cols
  FROM (SELECT DISTINCT tconst, pos, name FROM vals WHERE s <> 3) GROUP BY tconst
)
SELECT c.tconst, c.change,
       CASE WHEN c.change = 'changed' THEN coalesce(d.cols, []::VARCHAR[]) END AS changed_columns
FROM changes c LEFT JOIN diffcols d ON d.tconst = c.tconst
WHERE c.change IS NOT NULL
