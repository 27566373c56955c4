-- Titles listing both genres of each unordered genre pair.
WITH t AS (
  SELECT tconst, CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END AS genres
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
), tg AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM t
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM tg a JOIN tg b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
