-- Flagship ranking on this month's titles against next month's (reporting year 2024).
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
), old_listed AS (
  SELECT name_id, primary_name, unnest(string_split(known_for, ',')) AS title_id FROM people
), old_titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year
  FROM title_basics
), old_counts AS (
  SELECT l.name_id, l.primary_name, count(*) AS movie_count
  FROM old_listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id
  JOIN old_titles t ON t.title_id = l.title_id
  WHERE t.year >= 2014 GROUP BY l.name_id, l.primary_name
), old AS (
  SELECT name_id, primary_name, movie_count,
         CAST(row_number() OVER (ORDER BY movie_count DESC, name_id, primary_name NULLS FIRST) AS INTEGER) AS ranking
  FROM old_counts
), new_listed AS (
  SELECT name_id, primary_name, unnest(string_split(known_for, ',')) AS title_id FROM people
), new_titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year
  FROM title_basics_next
), new_counts AS (
  SELECT l.name_id, l.primary_name, count(*) AS movie_count
  FROM new_listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id
  JOIN new_titles t ON t.title_id = l.title_id
  WHERE t.year >= 2014 GROUP BY l.name_id, l.primary_name
), new AS (
  SELECT name_id, primary_name, movie_count,
         CAST(row_number() OVER (ORDER BY movie_count DESC, name_id, primary_name NULLS FIRST) AS INTEGER) AS ranking
  FROM new_counts
)
SELECT coalesce(o.name_id, n.name_id) AS name_id,
       CASE WHEN o.name_id IS NOT NULL THEN o.primary_name ELSE n.primary_name END AS primary_name,
       o.ranking AS old_ranking, n.ranking AS new_ranking, o.movie_count AS old_movie_count, n.movie_count AS new_movie_count,
       CAST(o.ranking - n.ranking AS INTEGER) AS rank_change
FROM old o FULL OUTER JOIN new n ON n.name_id = o.name_id AND n.primary_name IS NOT DISTINCT FROM o.primary_name
