-- Every credited person numbered by credit rows.
WITH c AS (SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst FROM principals), n AS (
  SELECT nconst, count(*) AS credits FROM c WHERE nconst IS NOT NULL GROUP BY nconst
)
SELECT nconst, credits, CAST(row_number() OVER (ORDER BY credits DESC, nconst) AS INTEGER) AS ranking FROM n
