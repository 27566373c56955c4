-- One row per known-for entry of each people row.
WITH listed AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id, CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         unnest(string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',')) AS title_id
  FROM name_basics
)
SELECT name_id, primary_name, title_id FROM listed
