-- Credits whose title this month's dump lacks, and whether next month's dump has it.
SELECT tconst AS title_id, nullif(nullif(ordering, '\N'), 'none') AS ordering, nullif(nullif(nconst, '\N'), 'none') AS name_id,
       nullif(nullif(category, '\N'), 'none') AS category, nullif(nullif(job, '\N'), 'none') AS job,
       nullif(nullif(characters, '\N'), 'none') AS characters,
       tconst IN (SELECT tconst FROM title_basics_next WHERE tconst IS NOT NULL) AS released
FROM principals
WHERE tconst NOT IN ('\N', 'none') AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
