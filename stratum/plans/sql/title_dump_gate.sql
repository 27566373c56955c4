-- Titles each monthly dump added, removed or left without a year, against the dump before.
WITH months AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS month FROM (SELECT DISTINCT snapshot FROM title_basics_history)
), titles AS (
  SELECT month, tconst, bool_or(coalesce(regexp_matches(startYear, '^\s*[0-9]{4}\s*$'), false)) AS dated
  FROM title_basics_history JOIN months USING (snapshot)
  WHERE tconst NOT IN ('\N', 'none') GROUP BY ALL
), losses AS (
  SELECT b.month + 1 AS month, count(*) AS had, count(*) FILTER (n.tconst IS NULL) AS removed,
         count(*) FILTER (b.dated AND NOT n.dated) AS lost_years
  FROM titles b LEFT JOIN titles n ON n.month = b.month + 1 AND n.tconst = b.tconst GROUP BY ALL
), gains AS (
  SELECT n.month, count(*) AS titles, count(*) FILTER (b.tconst IS NULL) AS added
  FROM titles n LEFT JOIN titles b ON n.month = b.month + 1 AND n.tconst = b.tconst GROUP BY ALL
)
SELECT snapshot, coalesce(titles, 0) AS titles,
       CASE WHEN month > 1 THEN coalesce(added, 0) END AS added,
       CASE WHEN month > 1 THEN coalesce(removed, 0) END AS removed,
       CASE WHEN month > 1 THEN coalesce(lost_years, 0) END AS lost_years,
       month = 1 OR coalesce(removed + lost_years, 0) <= coalesce(had, 0) * 0.001 AS accepted
FROM months LEFT JOIN gains USING (month) LEFT JOIN losses USING (month)
