-- Each people row's profession and known-for lists as arrays.
SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst, string_split(CASE WHEN primaryProfession IN ('\N', 'none') THEN NULL ELSE primaryProfession END, ',') AS primary_profession,
       string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',') AS title_ids
FROM name_basics
