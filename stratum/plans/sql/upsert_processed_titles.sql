-- Next month's processed titles merged into this month's: every distinct new row with the
-- action its title took (inserted, updated or unchanged).
WITH u AS (
  SELECT *, 1 AS side FROM (SELECT DISTINCT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id, CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type, CASE WHEN primaryTitle IN ('\N', 'none') THEN NULL ELSE primaryTitle END AS primary_title,
         CASE WHEN originalTitle IN ('\N', 'none') THEN NULL ELSE originalTitle END AS original_title, coalesce(isAdult = '1', false) AS is_adult,
         CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END AS start_year, CASE WHEN endYear IN ('\N', 'none') THEN NULL ELSE endYear END AS end_year, CASE WHEN runtimeMinutes IN ('\N', 'none') THEN NULL ELSE runtimeMinutes END AS runtime_minutes,
         string_split(CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END, ',') AS genres
  FROM title_basics)
  UNION ALL
  SELECT *, 2 AS side FROM (SELECT DISTINCT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id, CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type, CASE WHEN primaryTitle IN ('\N', 'none') THEN NULL ELSE primaryTitle END AS primary_title,
         CASE WHEN originalTitle IN ('\N', 'none') THEN NULL ELSE originalTitle END AS original_title, coalesce(isAdult = '1', false) AS is_adult,
         CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END AS start_year, CASE WHEN endYear IN ('\N', 'none') THEN NULL ELSE endYear END AS end_year, CASE WHEN runtimeMinutes IN ('\N', 'none') THEN NULL ELSE runtimeMinutes END AS runtime_minutes,
         string_split(CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END, ',') AS genres
  FROM title_basics_next)
), rows AS (
  SELECT title_id, title_type, primary_title, original_title, is_adult, start_year, end_year, runtime_minutes, genres, bit_or(side) AS sides FROM u GROUP BY ALL
), per AS (
  SELECT title_id, bit_or(sides) AS present, max(CASE WHEN sides <> 3 THEN 1 ELSE 0 END) AS differs
  FROM rows GROUP BY title_id
)
SELECT r.title_id, r.title_type, r.primary_title, r.original_title, r.is_adult, r.start_year, r.end_year, r.runtime_minutes, r.genres,
       CASE WHEN p.present = 2 THEN 'inserted' WHEN p.differs = 1 THEN 'updated' ELSE 'unchanged' END AS action
FROM rows r JOIN per p ON p.title_id IS NOT DISTINCT FROM r.title_id
WHERE r.sides <> 1
