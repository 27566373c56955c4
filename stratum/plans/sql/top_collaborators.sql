-- Each person's five most frequent co-credited people.
WITH m AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), pairs AS (
  SELECT a.nconst, b.nconst AS collaborator, count(*) AS shared_titles
  FROM m a JOIN m b ON a.tconst = b.tconst AND a.nconst <> b.nconst
  GROUP BY a.nconst, b.nconst
), ranked AS (
  SELECT nconst, CAST(row_number() OVER (PARTITION BY nconst ORDER BY shared_titles DESC, collaborator) AS INTEGER) AS rank,
         collaborator, shared_titles
  FROM pairs
)
SELECT nconst, rank, collaborator, shared_titles FROM ranked WHERE rank <= 5
