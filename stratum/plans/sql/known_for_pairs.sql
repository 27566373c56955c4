-- One row per known-for entry of each people row, with its 1-based position.
WITH p AS (
  SELECT CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
         CASE WHEN primaryName IN ('\N', 'none') THEN NULL ELSE primaryName END AS primary_name,
         string_split(CASE WHEN knownForTitles IN ('\N', 'none') THEN NULL ELSE knownForTitles END, ',') AS ids
  FROM name_basics
), e AS (
  SELECT nconst, primary_name, unnest(generate_series(1, len(ids))) AS position, ids FROM p WHERE ids IS NOT NULL
)
SELECT nconst, primary_name, CAST(position AS INTEGER) AS position, ids[position] AS title_id
FROM e WHERE ids[position] <> ''
