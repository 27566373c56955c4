-- Null, \N, none and blank cells of every column of the four dumps.
SELECT 'title_basics' AS table_name, 'tconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tconst IS NULL) AS nulls,
       count(*) FILTER (WHERE tconst = '\N') AS backslash_n,
       count(*) FILTER (WHERE tconst = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(tconst, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'titleType' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE titleType IS NULL) AS nulls,
       count(*) FILTER (WHERE titleType = '\N') AS backslash_n,
       count(*) FILTER (WHERE titleType = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(titleType, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'primaryTitle' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE primaryTitle IS NULL) AS nulls,
       count(*) FILTER (WHERE primaryTitle = '\N') AS backslash_n,
       count(*) FILTER (WHERE primaryTitle = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(primaryTitle, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'originalTitle' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE originalTitle IS NULL) AS nulls,
       count(*) FILTER (WHERE originalTitle = '\N') AS backslash_n,
       count(*) FILTER (WHERE originalTitle = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(originalTitle, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'isAdult' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE isAdult IS NULL) AS nulls,
       count(*) FILTER (WHERE isAdult = '\N') AS backslash_n,
       count(*) FILTER (WHERE isAdult = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(isAdult, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'startYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE startYear IS NULL) AS nulls,
       count(*) FILTER (WHERE startYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE startYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(startYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'endYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE endYear IS NULL) AS nulls,
       count(*) FILTER (WHERE endYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE endYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(endYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'runtimeMinutes' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE runtimeMinutes IS NULL) AS nulls,
       count(*) FILTER (WHERE runtimeMinutes = '\N') AS backslash_n,
       count(*) FILTER (WHERE runtimeMinutes = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(runtimeMinutes, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'genres' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE genres IS NULL) AS nulls,
       count(*) FILTER (WHERE genres = '\N') AS backslash_n,
       count(*) FILTER (WHERE genres = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(genres, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics
UNION ALL
SELECT 'title_basics_next' AS table_name, 'tconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tconst IS NULL) AS nulls,
       count(*) FILTER (WHERE tconst = '\N') AS backslash_n,
       count(*) FILTER (WHERE tconst = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(tconst, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'titleType' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE titleType IS NULL) AS nulls,
       count(*) FILTER (WHERE titleType = '\N') AS backslash_n,
       count(*) FILTER (WHERE titleType = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(titleType, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'primaryTitle' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE primaryTitle IS NULL) AS nulls,
       count(*) FILTER (WHERE primaryTitle = '\N') AS backslash_n,
       count(*) FILTER (WHERE primaryTitle = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(primaryTitle, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'originalTitle' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE originalTitle IS NULL) AS nulls,
       count(*) FILTER (WHERE originalTitle = '\N') AS backslash_n,
       count(*) FILTER (WHERE originalTitle = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(originalTitle, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'isAdult' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE isAdult IS NULL) AS nulls,
       count(*) FILTER (WHERE isAdult = '\N') AS backslash_n,
       count(*) FILTER (WHERE isAdult = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(isAdult, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'startYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE startYear IS NULL) AS nulls,
       count(*) FILTER (WHERE startYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE startYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(startYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'endYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE endYear IS NULL) AS nulls,
       count(*) FILTER (WHERE endYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE endYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(endYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'runtimeMinutes' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE runtimeMinutes IS NULL) AS nulls,
       count(*) FILTER (WHERE runtimeMinutes = '\N') AS backslash_n,
       count(*) FILTER (WHERE runtimeMinutes = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(runtimeMinutes, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'title_basics_next' AS table_name, 'genres' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE genres IS NULL) AS nulls,
       count(*) FILTER (WHERE genres = '\N') AS backslash_n,
       count(*) FILTER (WHERE genres = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(genres, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM title_basics_next
UNION ALL
SELECT 'name_basics' AS table_name, 'nconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE nconst IS NULL) AS nulls,
       count(*) FILTER (WHERE nconst = '\N') AS backslash_n,
       count(*) FILTER (WHERE nconst = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(nconst, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'name_basics' AS table_name, 'primaryName' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE primaryName IS NULL) AS nulls,
       count(*) FILTER (WHERE primaryName = '\N') AS backslash_n,
       count(*) FILTER (WHERE primaryName = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(primaryName, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'name_basics' AS table_name, 'birthYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE birthYear IS NULL) AS nulls,
       count(*) FILTER (WHERE birthYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE birthYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(birthYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'name_basics' AS table_name, 'deathYear' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE deathYear IS NULL) AS nulls,
       count(*) FILTER (WHERE deathYear = '\N') AS backslash_n,
       count(*) FILTER (WHERE deathYear = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(deathYear, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'name_basics' AS table_name, 'primaryProfession' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE primaryProfession IS NULL) AS nulls,
       count(*) FILTER (WHERE primaryProfession = '\N') AS backslash_n,
       count(*) FILTER (WHERE primaryProfession = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(primaryProfession, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'name_basics' AS table_name, 'knownForTitles' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE knownForTitles IS NULL) AS nulls,
       count(*) FILTER (WHERE knownForTitles = '\N') AS backslash_n,
       count(*) FILTER (WHERE knownForTitles = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(knownForTitles, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM name_basics
UNION ALL
SELECT 'principals' AS table_name, 'tconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tconst IS NULL) AS nulls,
       count(*) FILTER (WHERE tconst = '\N') AS backslash_n,
       count(*) FILTER (WHERE tconst = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(tconst, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'ordering' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE ordering IS NULL) AS nulls,
       count(*) FILTER (WHERE ordering = '\N') AS backslash_n,
       count(*) FILTER (WHERE ordering = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(ordering, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'nconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE nconst IS NULL) AS nulls,
       count(*) FILTER (WHERE nconst = '\N') AS backslash_n,
       count(*) FILTER (WHERE nconst = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(nconst, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'category' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE category IS NULL) AS nulls,
       count(*) FILTER (WHERE category = '\N') AS backslash_n,
       count(*) FILTER (WHERE category = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(category, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'job' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE job IS NULL) AS nulls,
       count(*) FILTER (WHERE job = '\N') AS backslash_n,
       count(*) FILTER (WHERE job = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(job, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'characters' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE characters IS NULL) AS nulls,
       count(*) FILTER (WHERE characters = '\N') AS backslash_n,
       count(*) FILTER (WHERE characters = 'none') AS none_token,
       count(*) FILTER (WHERE regexp_full_match(characters, '[\s\p{Z}\x{85}\x{0B}]*')) AS blank
FROM principals
