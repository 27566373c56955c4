-- Flagship ranking for reporting year 2024 (threshold 2014), stated over the raw dumps.
WITH people AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END AS known_for
  FROM name_basics
), listed AS (
  SELECT name_id, primary_name, unnest(string_split(known_for, ',')) AS title_id FROM people
), credits AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id
  FROM principals
), titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year,
         CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE string_split(genres, ',') END AS genres
  FROM title_basics
), qualifying AS (
  SELECT l.name_id, l.primary_name, t.genres
  FROM listed l
  JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id
  JOIN titles t ON t.title_id = l.title_id
  WHERE t.year >= 2024 - 10
), totals AS (
  SELECT name_id, primary_name, count(*) AS movie_count FROM qualifying GROUP BY name_id, primary_name
), genre_counts AS (
  SELECT name_id, genre, count(*) AS genre_count
  FROM (SELECT name_id, unnest(genres) AS genre FROM qualifying)
  GROUP BY name_id, genre
), favourite AS (
  SELECT name_id, genre, genre_count,
         row_number() OVER (PARTITION BY name_id ORDER BY genre_count DESC, genre) AS n
  FROM genre_counts
)
SELECT t.name_id, t.primary_name, t.movie_count, f.genre, f.genre_count,
       CAST(row_number() OVER (ORDER BY t.movie_count DESC, t.name_id, t.primary_name NULLS FIRST) AS INTEGER) AS ranking
FROM totals t LEFT JOIN favourite f ON f.name_id = t.name_id AND f.n = 1
