-- Distinct (title, genre) over all title rows.
SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
FROM title_basics
WHERE tconst NOT IN ('\N', 'none') AND genres NOT IN ('\N', 'none')
