-- Contents of each source drop against the packages its delivery note declares.
WITH f AS (SELECT scan_id, sha256(content) AS sha, path FROM scan_files WHERE NOT is_symlink AND octet_length(content) > 0),
found AS (SELECT scan_id, sha, count(*) AS n_files, list_sort(list(DISTINCT path)) AS paths FROM f GROUP BY ALL),
k AS (SELECT DISTINCT lower(sha256) AS sha, package, version FROM known_files),
d AS (SELECT DISTINCT scan_id, package, version FROM drop_packages)
SELECT scan_id, sha AS sha256,
       CASE WHEN EXISTS (SELECT 1 FROM k JOIN d USING (package) WHERE k.sha = found.sha AND d.scan_id = found.scan_id
                         AND (d.version IS NULL OR d.version = k.version)) THEN 'declared'
            WHEN EXISTS (SELECT 1 FROM k JOIN d USING (package) WHERE k.sha = found.sha AND d.scan_id = found.scan_id)
            THEN 'other_version'
            WHEN EXISTS (SELECT 1 FROM k WHERE k.sha = found.sha) THEN 'undeclared' ELSE 'unknown' END AS status,
       n_files, paths
FROM found
UNION ALL
SELECT DISTINCT d.scan_id, k.sha, 'missing', 0, CAST([] AS VARCHAR[])
FROM d JOIN k USING (package, version)
WHERE k.sha <> sha256('') AND NOT EXISTS (SELECT 1 FROM found WHERE found.scan_id = d.scan_id AND found.sha = k.sha)
