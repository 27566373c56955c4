-- Credit rows per title decade, split into the main categories.
WITH years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst
), c AS (
  SELECT CASE WHEN p.tconst IN ('\N', 'none') THEN NULL ELSE p.tconst END AS tconst,
         CASE WHEN p.category IN ('\N', 'none') THEN NULL ELSE p.category END AS category
  FROM principals p
), l AS (
  SELECT CAST(y.year - (((y.year % 10) + 10) % 10) AS INTEGER) AS decade, c.category
  FROM c LEFT JOIN years y ON y.tconst = c.tconst
)
SELECT decade,
       count(*) FILTER (WHERE category = 'actor') AS actor,
       count(*) FILTER (WHERE category = 'actress') AS actress,
       count(*) FILTER (WHERE category = 'self') AS self,
       count(*) FILTER (WHERE category = 'director') AS director,
       count(*) FILTER (WHERE category = 'writer') AS writer,
       count(*) FILTER (WHERE category = 'producer') AS producer,
       count(*) FILTER (WHERE category IS NULL OR category NOT IN ('actor', 'actress', 'self', 'director', 'writer', 'producer')) AS other,
       count(*) AS total
FROM l GROUP BY decade
