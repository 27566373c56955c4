-- Per credited person: distinct titles and the genre on most of them.
WITH pairs AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), tg AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
  FROM title_basics WHERE tconst NOT IN ('\N', 'none') AND genres NOT IN ('\N', 'none')
), totals AS (
  SELECT nconst, count(*) AS total_titles FROM pairs GROUP BY nconst
), per AS (
  SELECT p.nconst, g.genre, count(*) AS genre_titles FROM pairs p JOIN tg g ON g.tconst = p.tconst GROUP BY p.nconst, g.genre
), best AS (
  SELECT nconst, genre, genre_titles, row_number() OVER (PARTITION BY nconst ORDER BY genre_titles DESC, genre) AS n FROM per
)
SELECT t.nconst, t.total_titles, b.genre, b.genre_titles
FROM totals t LEFT JOIN best b ON b.nconst = t.nconst AND b.n = 1
