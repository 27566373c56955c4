-- People of the people dump that no credit row names.
WITH people AS (
  SELECT nconst, bool_or(knownForTitles IS NOT NULL AND knownForTitles NOT IN ('\N', 'none')) AS has_known_for
  FROM name_basics WHERE nconst NOT IN ('\N', 'none') GROUP BY nconst
)
SELECT nconst, has_known_for FROM people
WHERE nconst NOT IN (SELECT nconst FROM principals WHERE nconst IS NOT NULL AND nconst NOT IN ('\N', 'none'))
