-- SHA-256 and byte size of every stored file of history, scans and snapshots.
SELECT DISTINCT 'history' AS source, CAST(file_id AS VARCHAR) AS id, sha256(content) AS sha256,
       CAST(octet_length(content) AS BIGINT) AS size FROM file_versions
UNION ALL
SELECT 'scan', CAST(scan_file_id AS VARCHAR), sha256(content), CAST(octet_length(content) AS BIGINT) FROM scan_files
UNION ALL
SELECT DISTINCT 'snapshot', repo_url || chr(9) || tag || chr(9) || path, sha256(content),
       CAST(octet_length(content) AS BIGINT) FROM snapshot_files
