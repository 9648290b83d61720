-- Trusted and untrusted origins of every known content.
WITH s AS (SELECT list_transform(string_split(trusted, ':'), lambda e: string_split(e, '|')) AS parts
           FROM trust_settings),
tp AS (SELECT DISTINCT p[1] AS package, p[2] AS origin
       FROM (SELECT unnest(parts) AS p FROM s
             WHERE list_bool_and(list_transform(parts, lambda p: len(p) = 2 AND p[1] <> '' AND p[2] <> '')))),
k AS (SELECT DISTINCT lower(sha256) AS sha, package, version FROM known_files),
ko AS (SELECT k.sha, o.origin, tp.package IS NOT NULL AS t
       FROM k LEFT JOIN (SELECT DISTINCT * FROM package_origins) o USING (package, version)
              LEFT JOIN tp ON tp.package = k.package AND tp.origin = o.origin)
SELECT sha AS sha256, bool_or(t) AS trusted,
       coalesce(list_sort(list_distinct(list(origin) FILTER (WHERE t))), []) AS trusted_origins,
       coalesce(list_sort(list_distinct(list(origin) FILTER (WHERE NOT t AND origin IS NOT NULL))), [])
           AS untrusted_origins
FROM ko GROUP BY sha
