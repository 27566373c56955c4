-- Recent known-for credits per person and name.
WITH listed AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id, CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         unnest(string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',')) AS title_id
  FROM name_basics
), credits AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id, CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id FROM principals
), titles AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id, CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END AS start_year,
         string_split(CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END, ',') AS genres
  FROM title_basics
), composite AS (SELECT l.name_id, l.primary_name, l.title_id FROM listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id), dimension AS (SELECT c.name_id, c.primary_name, c.title_id, t.start_year, t.genres FROM composite c JOIN titles t ON t.title_id = c.title_id), recent AS (SELECT * FROM dimension WHERE TRY_CAST(NULLIF(regexp_extract(start_year, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) >= 2014)
SELECT name_id, primary_name, count(title_id) AS movie_count FROM recent GROUP BY name_id, primary_name
