-- Credit rows whose title or person is null or unknown.
WITH c AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst,
         CASE WHEN ordering IN ('\N', 'none') THEN NULL ELSE ordering END AS ordering,
         CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst
  FROM principals
), t AS (
  SELECT DISTINCT tconst FROM title_basics WHERE tconst NOT IN ('\N', 'none')
), p AS (
  SELECT DISTINCT nconst FROM name_basics WHERE nconst NOT IN ('\N', 'none')
), f AS (
  SELECT c.tconst, c.ordering, c.nconst, t.tconst IS NULL AS missing_title, p.nconst IS NULL AS missing_person
  FROM c LEFT JOIN t ON t.tconst = c.tconst LEFT JOIN p ON p.nconst = c.nconst
)
SELECT * FROM f WHERE missing_title OR missing_person
