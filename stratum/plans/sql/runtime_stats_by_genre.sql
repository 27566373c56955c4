-- Runtime statistics per genre over distinct (title, genre, usable runtime) triples.
WITH t AS (
  SELECT tconst, CASE WHEN genres IN ('\N', 'none') THEN NULL ELSE genres END AS genres,
         CASE WHEN regexp_full_match(runtimeMinutes, '[0-9]+') AND runtimeMinutes NOT IN ('\N', 'none')
              THEN TRY_CAST(runtimeMinutes AS BIGINT) END AS rt
  FROM title_basics WHERE tconst NOT IN ('\N', 'none')
), triples AS (
  SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre, CAST(rt AS INTEGER) AS runtime
  FROM t WHERE rt BETWEEN 1 AND 1440
)
SELECT genre, count(DISTINCT tconst) AS titles, count(*) AS triples,
       min(runtime) AS min_runtime, max(runtime) AS max_runtime, avg(runtime) AS avg_runtime
FROM triples GROUP BY genre
