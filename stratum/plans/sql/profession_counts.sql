-- Distinct people listing each profession.
WITH p AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
         CASE WHEN primaryProfession IN ('\N', 'none') THEN NULL ELSE primaryProfession END AS prof
  FROM name_basics
), e AS (
  SELECT DISTINCT nconst, unnest(list_filter(string_split(prof, ','), lambda x: x <> '')) AS profession
  FROM p WHERE nconst IS NOT NULL
)
SELECT profession, count(*) AS people FROM e GROUP BY profession
