-- People pairs (both with at least five titles) whose title sets have Jaccard >= 0.5.
WITH m AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), sizes AS (
  SELECT nconst, count(*) AS k FROM m GROUP BY nconst HAVING count(*) >= 5
), big AS (
  SELECT m.nconst, m.tconst, s.k FROM m JOIN sizes s ON s.nconst = m.nconst
), shared AS (
  SELECT a.nconst AS nconst, b.nconst AS neighbour, count(*) AS inter, any_value(a.k) AS ka, any_value(b.k) AS kb
  FROM big a JOIN big b ON a.tconst = b.tconst AND a.nconst <> b.nconst
  GROUP BY a.nconst, b.nconst
)
SELECT nconst, neighbour, inter / (ka + kb - inter) AS similarity FROM shared
WHERE inter / (ka + kb - inter) >= 0.5
