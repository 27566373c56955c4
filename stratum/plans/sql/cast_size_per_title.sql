-- Credits, people, performers and highest ordering per credited title.
WITH c AS (
  SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst,
         CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
         CASE WHEN category IN ('\N', 'none') THEN NULL ELSE category END AS category,
         CASE WHEN ordering IN ('\N', 'none') THEN NULL ELSE ordering END AS ordering
  FROM principals
)
SELECT tconst, count(*) AS credits, count(DISTINCT nconst) AS people,
       count(DISTINCT CASE WHEN category IN ('actor', 'actress', 'self') THEN nconst END) AS performers,
       max(TRY_CAST(NULLIF(regexp_extract(ordering, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS max_ordering
FROM c WHERE tconst IS NOT NULL GROUP BY tconst
