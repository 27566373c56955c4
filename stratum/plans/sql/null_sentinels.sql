-- The credits dump with sentinel cells as null.
SELECT CASE WHEN tconst IN ('\N', 'none') THEN NULL ELSE tconst END AS tconst, CASE WHEN ordering IN ('\N', 'none') THEN NULL ELSE ordering END AS ordering, CASE WHEN nconst IN ('\N', 'none') THEN NULL ELSE nconst END AS nconst,
       CASE WHEN category IN ('\N', 'none') THEN NULL ELSE category END AS category, CASE WHEN job IN ('\N', 'none') THEN NULL ELSE job END AS job, CASE WHEN characters IN ('\N', 'none') THEN NULL ELSE characters END AS characters
FROM principals
