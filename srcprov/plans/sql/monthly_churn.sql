-- Revisions, versions and never-seen contents per project and month.
WITH v AS (SELECT DISTINCT ON (file_id) * FROM file_versions),
     l AS (SELECT project, repo_url, revision, filepath, committed_at, sha256(content) AS sha,
                  CAST(date_trunc('month', committed_at) AS DATE) AS month
           FROM v WHERE file_mode <> '120000' AND octet_length(content) > 0),
     b AS (SELECT project, month, count(DISTINCT revision) AS n_revisions,
                  count(DISTINCT (repo_url, revision, filepath)) AS n_versions FROM l GROUP BY 1, 2),
     n AS (SELECT project, CAST(date_trunc('month', min(committed_at)) AS DATE) AS month FROM l GROUP BY project, sha)
SELECT b.project, b.month, CAST(n_revisions AS BIGINT) AS n_revisions, CAST(n_versions AS BIGINT) AS n_versions,
       CAST((SELECT count(*) FROM n WHERE n.project = b.project AND n.month = b.month) AS BIGINT) AS n_new
FROM b
