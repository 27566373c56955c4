-- Every distinct raw title row of the two snapshots with first and last snapshot.
WITH b AS (
  SELECT *, 1 AS n FROM title_basics
  UNION ALL
  SELECT *, 2 AS n FROM title_basics_next
)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, CAST(min(n) AS INTEGER) AS first_snapshot, CAST(max(n) AS INTEGER) AS last_snapshot,
       max(n) = 2 AS current
FROM b GROUP BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
