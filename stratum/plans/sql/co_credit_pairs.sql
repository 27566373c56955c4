-- Pairs of people credited together on at least two distinct titles.
WITH m AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared_titles
FROM m a JOIN m b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING count(*) >= 2
