-- Age at credit per title decade and credit category.
WITH births AS (
  SELECT nconst, min(TRY_CAST(NULLIF(regexp_extract(birthYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS birth
  FROM name_basics WHERE nconst NOT IN ('\N', 'none') AND birthYear NOT IN ('\N', 'none')
  GROUP BY nconst
), years AS (
  SELECT tconst, min(TRY_CAST(NULLIF(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)) AS year
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND startYear NOT IN ('\N', 'none')
  GROUP BY tconst
), triples AS (
  SELECT DISTINCT nconst, tconst, CASE WHEN category IN ('\N', 'none') THEN NULL ELSE category END AS category
  FROM principals WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), aged AS (
  SELECT y.year - (((y.year % 10) + 10) % 10) AS decade, t.category, y.year - b.birth AS age
  FROM triples t JOIN years y ON y.tconst = t.tconst JOIN births b ON b.nconst = t.nconst
  WHERE y.year IS NOT NULL AND b.birth IS NOT NULL
)
SELECT CAST(decade AS INTEGER) AS decade, category, count(*) AS credits, CAST(min(age) AS INTEGER) AS min_age,
       CAST(max(age) AS INTEGER) AS max_age, avg(age) AS avg_age
FROM aged WHERE age BETWEEN 0 AND 120 GROUP BY decade, category
