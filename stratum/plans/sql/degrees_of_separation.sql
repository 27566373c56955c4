-- Fewest shared-title steps from person nm0000100 to every reachable person (breadth-first,
-- each person keyed once by the distance at which the search first reaches them).
WITH RECURSIVE m AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), adj AS (
  SELECT DISTINCT a.nconst AS src, b.nconst AS dst FROM m a JOIN m b ON a.tconst = b.tconst AND a.nconst <> b.nconst
), bfs(nconst, distance) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, 0 FROM m WHERE nconst = 'nm0000100'
  UNION
  SELECT a.dst, min(b.distance) + 1
  FROM bfs b JOIN adj a ON a.src = b.nconst
  LEFT JOIN recurring.bfs r ON r.nconst = a.dst
  WHERE r.nconst IS NULL
  GROUP BY a.dst
)
SELECT nconst, CAST(distance AS INTEGER) AS distance FROM bfs
