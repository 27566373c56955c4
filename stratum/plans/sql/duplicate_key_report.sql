-- Ids on two or more rows of their dump, with the number of different full rows.
SELECT 'title_basics' AS table_name, tconst AS key_value, CAST(sum(k) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, count(*) AS k FROM title_basics GROUP BY tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres)
GROUP BY tconst HAVING sum(k) >= 2
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key_value, CAST(sum(k) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles, count(*) AS k FROM name_basics GROUP BY nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles)
GROUP BY nconst HAVING sum(k) >= 2
