-- Directory, base name and depth of every stored path.
SELECT DISTINCT project, filepath,
       CASE WHEN strpos(filepath, '/') > 0 THEN regexp_extract(filepath, '^(.*)/[^/]*$', 1) ELSE '' END AS dirname,
       regexp_extract(filepath, '([^/]*)$', 1) AS filename,
       CAST(length(filepath) - length(replace(filepath, '/', '')) AS BIGINT) AS depth
FROM file_versions
