-- Drift between consecutive numeric version tags of each repository.
WITH t AS (SELECT DISTINCT repo_url, tag FROM snapshot_files),
v AS (SELECT repo_url, tag, regexp_replace(regexp_replace(tag, '^.*-', ''), '^v', '') AS ver FROM t),
o AS (SELECT repo_url, tag, list_transform(string_split(ver, '.'), lambda x: CAST(x AS HUGEINT)) AS k
      FROM v WHERE regexp_full_match(ver, '[0-9]+(\.[0-9]+)*')),
c AS (SELECT repo_url, tag AS tag_a, lead(tag) OVER (PARTITION BY repo_url ORDER BY k, tag) AS tag_b FROM o),
f AS (SELECT DISTINCT repo_url, tag, path, sha256(content) AS sha FROM snapshot_files
      WHERE NOT is_symlink AND octet_length(content) > 0),
a AS (SELECT c.repo_url, c.tag_a, c.tag_b, f.path, f.sha FROM c JOIN f ON f.repo_url = c.repo_url AND f.tag = c.tag_a),
b AS (SELECT c.repo_url, c.tag_a, c.tag_b, f.path, f.sha FROM c JOIN f ON f.repo_url = c.repo_url AND f.tag = c.tag_b),
j AS (SELECT coalesce(a.repo_url, b.repo_url) AS repo_url, coalesce(a.tag_a, b.tag_a) AS tag_a,
             coalesce(a.tag_b, b.tag_b) AS tag_b, a.sha AS sa, b.sha AS sb
      FROM a FULL JOIN b ON a.repo_url = b.repo_url AND a.tag_a = b.tag_a AND a.tag_b = b.tag_b AND a.path = b.path),
g AS (SELECT repo_url, tag_a, tag_b, count(*) FILTER (WHERE sa = sb) AS identical,
             count(*) FILTER (WHERE sa <> sb) AS changed, count(*) FILTER (WHERE sa IS NULL) AS added,
             count(*) FILTER (WHERE sb IS NULL) AS removed FROM j GROUP BY ALL)
SELECT c.repo_url, c.tag_a, c.tag_b, CAST(coalesce(identical, 0) AS BIGINT) AS identical,
       CAST(coalesce(changed, 0) AS BIGINT) AS changed, CAST(coalesce(added, 0) AS BIGINT) AS added,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed
FROM c LEFT JOIN g USING (repo_url, tag_a, tag_b) WHERE c.tag_b IS NOT NULL
