-- Connected components of the co-credit graph: the smallest id reachable from each person and
-- the component's size (labels spread from the nodes whose label last changed).
WITH RECURSIVE m AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), adj AS (
  SELECT DISTINCT a.nconst AS src, b.nconst AS dst FROM m a JOIN m b ON a.tconst = b.tconst AND a.nconst <> b.nconst
), lab(nconst, label) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, nconst FROM m
  UNION
  SELECT a.dst, min(l.label)
  FROM lab l JOIN adj a ON a.src = l.nconst
  JOIN recurring.lab r ON r.nconst = a.dst
  GROUP BY a.dst
  HAVING min(l.label) < min(r.label)
)
SELECT nconst, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM lab
