-- Exact-hash drift counts per listed snapshot pair, any extension.
WITH f AS (SELECT DISTINCT repo_url, tag, path, sha256(content) AS sha FROM snapshot_files
           WHERE NOT is_symlink AND octet_length(content) > 0),
     a AS (SELECT p.pair_id, f.path, f.sha FROM tag_pairs p JOIN f ON f.repo_url = p.repo_a AND f.tag = p.tag_a),
     b AS (SELECT p.pair_id, f.path, f.sha FROM tag_pairs p JOIN f ON f.repo_url = p.repo_b AND f.tag = p.tag_b),
     j AS (SELECT coalesce(a.pair_id, b.pair_id) AS pair_id, coalesce(a.path, b.path) AS path, a.sha AS sa, b.sha AS sb
           FROM a FULL JOIN b ON a.pair_id = b.pair_id AND a.path = b.path),
     c AS (SELECT pair_id,
                  count(DISTINCT path) FILTER (WHERE sa = sb) AS identical,
                  count(DISTINCT path) FILTER (WHERE sa <> sb) AS changed,
                  count(DISTINCT path) FILTER (WHERE sb IS NULL) AS only_a,
                  count(DISTINCT path) FILTER (WHERE sa IS NULL) AS only_b FROM j GROUP BY pair_id)
SELECT p.pair_id, CAST(coalesce(identical, 0) AS BIGINT) AS identical, CAST(coalesce(changed, 0) AS BIGINT) AS changed,
       CAST(coalesce(only_a, 0) AS BIGINT) AS only_a, CAST(coalesce(only_b, 0) AS BIGINT) AS only_b
FROM tag_pairs p LEFT JOIN c USING (pair_id)
