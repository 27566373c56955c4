-- Every credit row with its title's and its person's attributes, each the smallest present value.
WITH t AS (
  SELECT tconst, min(nullif(nullif(titleType, '\N'), 'none')) AS title_type,
         min(nullif(nullif(primaryTitle, '\N'), 'none')) AS primary_title,
         min(CAST(nullif(regexp_extract(startYear, '^\s*([0-9]{1,9})\s*$', 1), '') AS INTEGER)) AS start_year,
         string_split(min(nullif(nullif(genres, '\N'), 'none')), ',') AS genres
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') GROUP BY tconst
), n AS (
  SELECT nconst, min(nullif(nullif(primaryName, '\N'), 'none')) AS primary_name
  FROM name_basics WHERE nconst NOT IN ('\N', 'none') GROUP BY nconst
)
SELECT nullif(nullif(p.tconst, '\N'), 'none') AS title_id, nullif(nullif(p.nconst, '\N'), 'none') AS name_id,
       nullif(nullif(p.category, '\N'), 'none') AS category, title_type, primary_title, start_year, genres, primary_name
FROM principals p LEFT JOIN t ON t.tconst = p.tconst LEFT JOIN n ON n.nconst = p.nconst
