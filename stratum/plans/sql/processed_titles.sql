-- Processed titles: renamed, sentinel cells as null, genre lists, boolean adult flag.
SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS title_id,
       CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type,
       CASE WHEN primaryTitle IN ('\N', 'none') THEN NULL ELSE primaryTitle END AS primary_title,
       CASE WHEN originalTitle IN ('\N', 'none') THEN NULL ELSE originalTitle END AS original_title,
       coalesce(isAdult = '1', false) AS is_adult,
       CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END AS start_year,
       CASE WHEN endYear IN ('\N', 'none') THEN NULL ELSE endYear END AS end_year,
       CASE WHEN runtimeMinutes IN ('\N', 'none') THEN NULL ELSE runtimeMinutes END AS runtime_minutes,
       string_split(CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END, ',') AS genres
FROM title_basics
