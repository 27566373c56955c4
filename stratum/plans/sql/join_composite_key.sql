-- Known-for entries matched by credit rows on person and title.
WITH listed AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id, CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         unnest(string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',')) AS title_id
  FROM name_basics
), credits AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id, CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id FROM principals
), composite AS (SELECT l.name_id, l.primary_name, l.title_id FROM listed l JOIN credits c ON c.name_id = l.name_id AND c.title_id = l.title_id)
SELECT * FROM composite
