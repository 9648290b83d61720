-- Trusted (package, origin) pairs per setting; a setting with any malformed entry is rejected whole.
WITH s AS (SELECT setting_id, trusted,
                  list_transform(string_split(trusted, ':'), lambda e: string_split(e, '|')) AS parts
           FROM trust_settings),
m AS (SELECT setting_id, parts, coalesce(trusted, '') <> ''
             AND list_bool_and(list_transform(parts, lambda p: len(p) = 2 AND p[1] <> '' AND p[2] <> '')) AS ok
      FROM s)
SELECT DISTINCT setting_id, p[1] AS package, p[2] AS origin, CAST(NULL AS VARCHAR) AS error
FROM (SELECT setting_id, unnest(parts) AS p FROM m WHERE ok)
UNION ALL
SELECT setting_id, NULL, NULL, 'malformed' FROM m WHERE NOT ok
