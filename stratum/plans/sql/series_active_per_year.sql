-- Distinct television series running in each year (running series end in 2026).
WITH s AS (
  SELECT tconst,
         TRY_CAST(NULLIF(regexp_extract(CASE WHEN startYear IN ('\N', 'none') THEN NULL ELSE startYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS s,
         coalesce(TRY_CAST(NULLIF(regexp_extract(CASE WHEN endYear IN ('\N', 'none') THEN NULL ELSE endYear END, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER), 2026) AS e
  FROM title_basics
  WHERE tconst NOT IN ('\N', 'none') AND titleType IN ('tvSeries', 'tvMiniSeries')
), y AS (
  SELECT DISTINCT tconst, unnest(generate_series(s, greatest(s, e))) AS year FROM s WHERE s IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS series FROM y GROUP BY year
