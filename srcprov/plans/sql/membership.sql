-- Found flag and distinct package versions of each scanned file's content.
WITH f AS (SELECT scan_file_id, scan_id, lower(sha256(content)) AS sha256 FROM scan_files
           WHERE NOT is_symlink AND octet_length(content) > 0),
     k AS (SELECT lower(sha256) AS sha256, count(DISTINCT (package, version)) AS n FROM known_files GROUP BY 1)
SELECT scan_file_id, scan_id, f.sha256, k.n IS NOT NULL AS found, CAST(coalesce(k.n, 0) AS BIGINT) AS n_packages
FROM f LEFT JOIN k USING (sha256)
