-- Which dump file feeds which table in each landing batch, with collisions.
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*?/batch=[^/]*/)', 1) AS batch,
         string_split(path, '/')[-1] AS seg
  FROM landing_files WHERE NOT ends_with(path, '/')
), n AS (
  SELECT batch, path,
         replace(CASE WHEN ends_with(seg, '.tsv.gz') THEN seg[1:length(seg) - 7]
                      WHEN ends_with(seg, '.tsv') THEN seg[1:length(seg) - 4] END, '.', '_') AS stem
  FROM f WHERE batch <> ''
)
SELECT batch, CASE WHEN stem = 'title_principals' THEN 'principals' ELSE stem END AS table_name,
       CASE WHEN count(*) = 1 THEN max(path) END AS path, count(*) AS n_files
FROM n WHERE stem IS NOT NULL GROUP BY batch, table_name
