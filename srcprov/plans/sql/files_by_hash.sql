-- Every place a scanned content occurs.
SELECT lower(sha256(content)) AS sha256, CAST(count(*) AS BIGINT) AS n_files,
       CAST(count(DISTINCT scan_id) AS BIGINT) AS n_drops, list_sort(list(DISTINCT path)) AS paths
FROM scan_files WHERE NOT is_symlink AND octet_length(content) > 0 GROUP BY 1
