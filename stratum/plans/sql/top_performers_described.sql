-- Actors and actresses by distinct movies of 2014..2024.
WITH people AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END AS known_for
  FROM name_basics
), credits AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         CASE WHEN category IN ('\N', 'none') THEN NULL ELSE category END AS category
  FROM principals
), titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type,
         TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year,
         CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE string_split(genres, ',') END AS genres
  FROM title_basics
), movies AS (
  SELECT title_id, list_distinct(flatten(list(coalesce(genres, [])))) AS genre_set
  FROM titles WHERE title_type = 'movie' AND year BETWEEN 2014 AND 2024 AND title_id IS NOT NULL GROUP BY title_id
), acted AS (
  SELECT DISTINCT c.name_id, c.title_id FROM credits c JOIN movies m ON m.title_id = c.title_id
  WHERE c.category IN ('actor', 'actress') AND c.name_id IS NOT NULL
), per_id AS (
  SELECT name_id, count(*) AS movie_count FROM acted GROUP BY name_id
), genre_counts AS (
  SELECT a.name_id, g.genre, count(*) AS genre_count
  FROM acted a JOIN (SELECT title_id, unnest(genre_set) AS genre FROM movies) g ON g.title_id = a.title_id
  GROUP BY a.name_id, g.genre
), favourite AS (
  SELECT name_id, genre, genre_count, row_number() OVER (PARTITION BY name_id ORDER BY genre_count DESC, genre) AS n FROM genre_counts
), totals AS (
  SELECT DISTINCT p.name_id, p.primary_name, i.movie_count FROM people p JOIN per_id i ON i.name_id = p.name_id
)
SELECT t.name_id, t.primary_name, t.movie_count, f.genre, f.genre_count, CAST(row_number() OVER (ORDER BY t.movie_count DESC, t.name_id, t.primary_name NULLS FIRST) AS INTEGER) AS ranking
FROM totals t LEFT JOIN favourite f ON f.name_id = t.name_id AND f.n = 1
