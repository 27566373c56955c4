-- Episodes, air years and missing episode numbers of each season of every series.
WITH e AS (
  SELECT tconst, parentTconst AS series_id,
         CAST(nullif(regexp_extract(seasonNumber, '^\s*([0-9]{1,9})\s*$', 1), '') AS INTEGER) AS season,
         CAST(nullif(regexp_extract(episodeNumber, '^\s*([0-9]{1,9})\s*$', 1), '') AS INTEGER) AS number
  FROM title_episode WHERE parentTconst NOT IN ('\N', 'none')
), y AS (
  SELECT tconst, CAST(nullif(regexp_extract(startYear, '^\s*([0-9]{1,9})\s*$', 1), '') AS INTEGER) AS year FROM title_basics
)
SELECT series_id, season, count(DISTINCT nullif(nullif(e.tconst, '\N'), 'none')) AS episodes, max(number) AS last_number,
       max(number) - count(DISTINCT CASE WHEN number > 0 THEN number END) AS missing_numbers,
       min(year) AS first_year, max(year) AS last_year
FROM e LEFT JOIN y ON y.tconst = e.tconst AND e.tconst NOT IN ('\N', 'none')
GROUP BY series_id, season
