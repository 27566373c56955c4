-- Flagship ranking counting distinct recent known-for titles (reporting year 2024).
WITH people AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END AS known_for
  FROM name_basics
), listed AS (
  SELECT DISTINCT name_id, primary_name, unnest(string_split(known_for, ',')) AS title_id FROM people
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
), recent AS (
  SELECT title_id, list_distinct(flatten(list(coalesce(genres, [])))) AS genre_set
  FROM titles WHERE year >= 2014 AND title_id IS NOT NULL GROUP BY title_id
), qualifying AS (
  SELECT DISTINCT l.name_id, l.primary_name, l.title_id
  FROM listed l JOIN (SELECT DISTINCT name_id, title_id FROM credits) c ON c.name_id = l.name_id AND c.title_id = l.title_id
  JOIN recent r ON r.title_id = l.title_id
), totals AS (
  SELECT name_id, primary_name, count(*) AS movie_count FROM qualifying GROUP BY name_id, primary_name
), genre_counts AS (
  SELECT name_id, genre, count(*) AS genre_count FROM (
    SELECT DISTINCT q.name_id, q.title_id, unnest(r.genre_set) AS genre
    FROM (SELECT DISTINCT name_id, title_id FROM qualifying) q JOIN recent r ON r.title_id = q.title_id
  ) GROUP BY name_id, genre
), favourite AS (
  SELECT name_id, genre, genre_count, row_number() OVER (PARTITION BY name_id ORDER BY genre_count DESC, genre) AS n FROM genre_counts
)
SELECT t.name_id, t.primary_name, t.movie_count, f.genre, f.genre_count, CAST(row_number() OVER (ORDER BY t.movie_count DESC, t.name_id, t.primary_name NULLS FIRST) AS INTEGER) AS ranking
FROM totals t LEFT JOIN favourite f ON f.name_id = t.name_id AND f.n = 1
