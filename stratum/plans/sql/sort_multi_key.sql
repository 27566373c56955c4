-- Recent known-for credit counts per person, ordered by count, id and name.
WITH listed AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         unnest(string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',')) AS title_id
  FROM name_basics
), credits AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
         CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id
  FROM principals
), titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year
  FROM title_basics
)
SELECT l.name_id, l.primary_name, count(*) AS movie_count
FROM listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id
JOIN titles t ON t.title_id = l.title_id
WHERE t.year >= 2014
GROUP BY l.name_id, l.primary_name
ORDER BY movie_count DESC, l.name_id, l.primary_name NULLS FIRST
