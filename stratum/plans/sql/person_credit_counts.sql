-- Recent known-for credit counts per person (reporting year 2024), ordered.
WITH people AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END AS known_for
  FROM name_basics
), listed AS (
  SELECT name_id, primary_name, unnest(string_split(known_for, ',')) AS title_id FROM people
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
)
SELECT l.name_id, l.primary_name, count(*) AS movie_count
FROM listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id
JOIN titles t ON t.title_id = l.title_id
WHERE t.year >= 2014
GROUP BY l.name_id, l.primary_name
ORDER BY movie_count DESC, l.name_id, l.primary_name NULLS FIRST
