-- Which landing deliveries hold each required dump exactly once, and the newest of them.
WITH listed AS (
  SELECT regexp_extract(path, '^(.*?/batch=[^/]*/)', 1) AS batch, size, NOT ends_with(path, '/') AS is_file, modified,
         string_split(path, '/')[-1] AS seg
  FROM landing_files
), files AS (
  SELECT *, replace(CASE WHEN NOT is_file THEN NULL WHEN ends_with(seg, '.tsv.gz') THEN seg[1:length(seg) - 7]
                         WHEN ends_with(seg, '.tsv') THEN seg[1:length(seg) - 4] END, '.', '_') AS stem
  FROM listed WHERE batch <> ''
), required AS (SELECT unnest(['name_basics', 'principals', 'title_basics']) AS t),
found AS (
  SELECT batch, t, count(*) FILTER (CASE WHEN stem = 'title_principals' THEN 'principals' ELSE stem END = t) AS n,
         count(*) FILTER (CASE WHEN stem = 'title_principals' THEN 'principals' ELSE stem END = t AND size > 0) AS filled
  FROM files, required GROUP BY ALL
), judged AS (
  SELECT batch, coalesce(list(t ORDER BY t) FILTER (filled = 0), []) AS missing_tables,
         coalesce(list(t ORDER BY t) FILTER (n > 1), []) AS colliding_tables, bool_and(filled > 0 AND n < 2) AS ready
  FROM found GROUP BY batch
), dated AS (
  SELECT judged.*, (SELECT max(modified) FROM files f WHERE f.batch = judged.batch AND is_file) AS delivered_at FROM judged
)
SELECT *, ready AND row_number() OVER (ORDER BY ready DESC, delivered_at DESC NULLS LAST, batch DESC) = 1 AS chosen FROM dated
