-- Each title row's adult flag and its boolean.
SELECT tconst, isAdult, coalesce(isAdult = '1', false) AS is_adult FROM title_basics
