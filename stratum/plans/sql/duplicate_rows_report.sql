-- Exact repeated rows in each of the four dumps (nulls equal nulls).
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, repeated_groups, CAST(surplus_rows AS BIGINT) AS surplus_rows FROM (SELECT 'title_basics' AS table_name, sum(k) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE k >= 2) AS repeated_groups, sum(k) - count(*) AS surplus_rows
FROM (SELECT count(*) AS k FROM title_basics GROUP BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres))
UNION ALL
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, repeated_groups, CAST(surplus_rows AS BIGINT) AS surplus_rows FROM (SELECT 'title_basics_next' AS table_name, sum(k) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE k >= 2) AS repeated_groups, sum(k) - count(*) AS surplus_rows
FROM (SELECT count(*) AS k FROM title_basics_next GROUP BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres))
UNION ALL
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, repeated_groups, CAST(surplus_rows AS BIGINT) AS surplus_rows FROM (SELECT 'name_basics' AS table_name, sum(k) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE k >= 2) AS repeated_groups, sum(k) - count(*) AS surplus_rows
FROM (SELECT count(*) AS k FROM name_basics GROUP BY nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles))
UNION ALL
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, repeated_groups, CAST(surplus_rows AS BIGINT) AS surplus_rows FROM (SELECT 'principals' AS table_name, sum(k) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE k >= 2) AS repeated_groups, sum(k) - count(*) AS surplus_rows
FROM (SELECT count(*) AS k FROM principals GROUP BY tconst, ordering, nconst, category, job, characters))
