-- Known-for entries that no credit row supports.
WITH l AS (
  SELECT DISTINCT nconst, unnest(list_filter(string_split(knownForTitles, ','), lambda x: x <> '')) AS title_id
  FROM name_basics
  WHERE nconst NOT IN ('\N', 'none') AND knownForTitles NOT IN ('\N', 'none')
), c AS (
  SELECT DISTINCT nconst, tconst FROM principals WHERE nconst NOT IN ('\N', 'none') AND tconst NOT IN ('\N', 'none')
), t AS (
  SELECT DISTINCT tconst FROM title_basics WHERE tconst NOT IN ('\N', 'none')
)
SELECT l.nconst, l.title_id, t.tconst IS NOT NULL AS has_title_row
FROM l LEFT JOIN t ON t.tconst = l.title_id
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.nconst = l.nconst AND c.tconst = l.title_id)
