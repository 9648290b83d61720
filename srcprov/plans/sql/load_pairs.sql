-- Validity and existence of both sides of each listed pair.
WITH s AS (SELECT DISTINCT repo_url, tag FROM snapshot_files)
SELECT p.pair_id,
       coalesce(trim(p.repo_a), '') <> '' AND coalesce(trim(p.tag_a), '') <> ''
       AND coalesce(trim(p.repo_b), '') <> '' AND coalesce(trim(p.tag_b), '') <> '' AS valid,
       EXISTS (SELECT 1 FROM s WHERE s.repo_url = p.repo_a AND s.tag = p.tag_a) AS has_a,
       EXISTS (SELECT 1 FROM s WHERE s.repo_url = p.repo_b AND s.tag = p.tag_b) AS has_b
FROM tag_pairs p
