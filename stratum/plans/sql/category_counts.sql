-- Credit rows, distinct people and distinct titles per cleaned category.
WITH c AS (
  SELECT CASE WHEN category IN ('\N', 'none') THEN NULL ELSE category END AS category,
         CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
         CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst
  FROM principals
)
SELECT category, count(*) AS credits, count(DISTINCT nconst) AS people, count(DISTINCT tconst) AS titles
FROM c GROUP BY category
