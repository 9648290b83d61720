-- Scanned files still to match upstream: unknown, or known only from untrusted origins.
WITH s AS (SELECT list_transform(string_split(trusted, ':'), lambda e: string_split(e, '|')) AS parts
           FROM trust_settings),
tp AS (SELECT DISTINCT p[1] AS package, p[2] AS origin
       FROM (SELECT unnest(parts) AS p FROM s
             WHERE list_bool_and(list_transform(parts, lambda p: len(p) = 2 AND p[1] <> '' AND p[2] <> '')))),
k AS (SELECT DISTINCT lower(sha256) AS sha, package, version FROM known_files),
kt AS (SELECT k.sha, bool_or(tp.package IS NOT NULL) AS trusted,
              coalesce(list_sort(list_distinct(list(o.origin) FILTER (WHERE tp.package IS NULL AND o.origin IS NOT NULL))), [])
                  AS untrusted_origins
       FROM k LEFT JOIN (SELECT DISTINCT * FROM package_origins) o USING (package, version)
              LEFT JOIN tp ON tp.package = k.package AND tp.origin = o.origin GROUP BY k.sha),
f AS (SELECT scan_file_id, scan_id, path, sha256(content) AS sha FROM scan_files
      WHERE NOT is_symlink AND octet_length(content) > 0)
SELECT f.scan_file_id, f.scan_id, f.path, CASE WHEN kt.sha IS NULL THEN 'unknown' ELSE 'untrusted' END AS reason
FROM f LEFT JOIN kt ON kt.sha = f.sha WHERE kt.sha IS NULL OR NOT kt.trusted
