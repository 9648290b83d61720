-- Scanned files whose content is in no known package.
WITH f AS (SELECT scan_file_id, scan_id, path, sha256(content) AS sha FROM scan_files
           WHERE NOT is_symlink AND octet_length(content) > 0)
SELECT scan_id, path, scan_file_id FROM f
WHERE NOT EXISTS (SELECT 1 FROM known_files k WHERE lower(k.sha256) = f.sha)
ORDER BY scan_id, path, scan_file_id
