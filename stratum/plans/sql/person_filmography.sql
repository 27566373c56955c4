-- Each credited person's sorted distinct titles and credit rows.
WITH c AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
         CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst
  FROM principals
), agg AS (
  SELECT nconst, list_sort(list_distinct(list(tconst) FILTER (WHERE tconst IS NOT NULL))) AS titles, count(*) AS credits
  FROM c WHERE nconst IS NOT NULL GROUP BY nconst
)
SELECT nconst, coalesce(titles, []) AS titles, CAST(len(coalesce(titles, [])) AS BIGINT) AS title_count, credits FROM agg
