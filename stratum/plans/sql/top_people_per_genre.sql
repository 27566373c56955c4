-- The ten people with the most credited titles in each genre.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), tg AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND genres NOT IN ('\N', 'none')
), per AS (
  SELECT g.genre, p.nconst, count(*) AS titles FROM pairs p JOIN tg g ON g.tconst = p.tconst GROUP BY g.genre, p.nconst
), r AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY titles DESC, nconst) AS INTEGER) AS rank, nconst, titles
  FROM per
)
SELECT genre, rank, nconst, titles FROM r WHERE rank <= 10
