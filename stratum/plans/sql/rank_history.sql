-- The flagship ranking of every archived title dump, as of the dump's year, and its monthly moves.
WITH months AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS month FROM (SELECT DISTINCT snapshot FROM title_basics_history)
), titles AS (
  SELECT tconst, snapshot,
         TRY_CAST(nullif(regexp_extract(startYear, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS year
  FROM title_basics_history WHERE tconst NOT IN ('\N', 'none')
), people AS (
  SELECT nconst, nullif(nullif(primaryName, '\N'), 'none') AS name,
         unnest(string_split(nullif(nullif(knownForTitles, '\N'), 'none'), ',')) AS tconst
  FROM name_basics WHERE nconst NOT IN ('\N', 'none')
), counts AS (
  SELECT t.snapshot, p.nconst AS name_id, p.name AS primary_name, count(*) AS movie_count
  FROM people p
  JOIN principals c ON c.nconst = p.nconst AND c.tconst = p.tconst
  JOIN titles t ON t.tconst = p.tconst
  WHERE t.year >= CAST(left(t.snapshot, 4) AS INTEGER) - 10
  GROUP BY ALL
), ranks AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot ORDER BY movie_count DESC, name_id, primary_name NULLS FIRST) AS ranking
  FROM counts
)
SELECT r.snapshot, r.name_id, r.primary_name, r.ranking, r.movie_count,
       b.ranking AS previous_ranking, b.ranking - r.ranking AS rank_change
FROM ranks r JOIN months m USING (snapshot)
LEFT JOIN (SELECT ranks.*, month FROM ranks JOIN months USING (snapshot)) b
  ON b.month = m.month - 1 AND b.name_id = r.name_id AND b.primary_name IS NOT DISTINCT FROM r.primary_name
