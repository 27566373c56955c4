-- Share of titles whose display title differs from the original title, per title type.
WITH t AS (
  SELECT tconst,
         CASE WHEN titleType IN ('\N', 'none') THEN NULL ELSE titleType END AS title_type,
         CASE WHEN primaryTitle IN ('\N', 'none') THEN NULL ELSE primaryTitle END AS p,
         CASE WHEN originalTitle IN ('\N', 'none') THEN NULL ELSE originalTitle END AS o
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
), per AS (
  SELECT title_type, tconst, max(CASE WHEN p IS NOT NULL AND o IS NOT NULL AND p <> o THEN 1 ELSE 0 END) AS r
  FROM t GROUP BY title_type, tconst
)
SELECT title_type, count(*) AS titles, CAST(sum(r) AS BIGINT) AS retitled, sum(r) / count(*) AS share
FROM per GROUP BY title_type
