-- Processed people: renamed, sentinel cells as null, lists split on commas.
SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS name_id,
       CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
       CASE WHEN birthYear IN ('\N', 'none') THEN NULL ELSE birthYear END AS birth_year,
       CASE WHEN deathYear IN ('\N', 'none') THEN NULL ELSE deathYear END AS death_year,
       string_split(CASE WHEN primaryProfession IN ('\N', 'none') THEN NULL ELSE primaryProfession END, ',') AS primary_profession,
       string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',') AS title_ids
FROM name_basics
