-- Validation result per raw title row: the first failed validation check, if any.
WITH t AS (
  SELECT tconst,
    CASE
      WHEN tconst IS NOT NULL AND tconst NOT IN ('\N', 'none') AND NOT regexp_full_match(tconst, 'tt[0-9]{7,}') THEN 'bad_id'
      WHEN isAdult IS NOT NULL AND isAdult NOT IN ('\N', 'none') AND isAdult NOT IN ('0', '1') THEN 'bad_adult'
      WHEN startYear IS NOT NULL AND startYear NOT IN ('\N', 'none') AND NOT regexp_full_match(startYear, '[0-9]{4}') THEN 'bad_start_year'
      WHEN endYear IS NOT NULL AND endYear NOT IN ('\N', 'none') AND NOT regexp_full_match(endYear, '[0-9]{4}') THEN 'bad_end_year'
      WHEN runtimeMinutes IS NOT NULL AND runtimeMinutes NOT IN ('\N', 'none') AND NOT regexp_full_match(runtimeMinutes, '[0-9]+') THEN 'bad_runtime'
      WHEN genres IS NOT NULL AND genres NOT IN ('\N', 'none') AND len(list_filter(string_split(genres, ','), lambda g: g NOT IN (
        'Action', 'Adult', 'Adventure', 'Animation', 'Biography', 'Comedy', 'Crime', 'Documentary', 'Drama',
        'Family', 'Fantasy', 'Film-Noir', 'Game-Show', 'History', 'Horror', 'Music', 'Musical', 'Mystery',
        'News', 'Reality-TV', 'Romance', 'Sci-Fi', 'Short', 'Sport', 'Talk-Show', 'Thriller', 'War', 'Western'))) > 0 THEN 'bad_genre'
    END AS reason
  FROM title_basics
)
SELECT tconst, reason IS NULL AS valid, reason FROM t
