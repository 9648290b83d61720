-- History repositories missing from the registry or registered only disabled.
WITH v AS (SELECT DISTINCT ON (file_id) * FROM file_versions),
     r AS (SELECT repo_url, bool_or(coalesce(enabled, false)) AS on_ FROM repo_registry WHERE kind = 'project' GROUP BY 1),
     p AS (SELECT repo_url, count(*) AS n_rows, count(DISTINCT revision) AS n_revisions FROM v GROUP BY 1)
SELECT p.repo_url, CASE WHEN r.on_ IS NULL THEN 'unregistered' ELSE 'disabled' END AS status,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_revisions AS BIGINT) AS n_revisions
FROM p LEFT JOIN r USING (repo_url) WHERE r.on_ IS NULL OR NOT r.on_
