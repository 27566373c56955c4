-- Each title row's start year text and the integer it spells.
SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst, CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END AS startYear, TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS start_year
FROM title_basics
