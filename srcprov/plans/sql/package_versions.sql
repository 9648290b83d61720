-- Package versions each drop's known files come from, with file counts and trust.
WITH s AS (SELECT list_transform(string_split(trusted, ':'), lambda e: string_split(e, '|')) AS parts
           FROM trust_settings),
tp AS (SELECT DISTINCT p[1] AS package, p[2] AS origin
       FROM (SELECT unnest(parts) AS p FROM s
             WHERE list_bool_and(list_transform(parts, lambda p: len(p) = 2 AND p[1] <> '' AND p[2] <> '')))),
k AS (SELECT DISTINCT lower(sha256) AS sha, package, version FROM known_files),
tv AS (SELECT DISTINCT o.package, o.version FROM package_origins o JOIN tp USING (package, origin)),
f AS (SELECT scan_file_id, scan_id, sha256(content) AS sha FROM scan_files
      WHERE NOT is_symlink AND octet_length(content) > 0),
g AS (SELECT f.scan_id, k.package, k.version, count(DISTINCT f.scan_file_id) AS n_files
      FROM f JOIN k ON k.sha = f.sha GROUP BY ALL)
SELECT g.scan_id, g.package, g.version, CAST(g.n_files AS BIGINT) AS n_files, tv.package IS NOT NULL AS trusted
FROM g LEFT JOIN tv USING (package, version)
