-- First entry and spread of every distinct content of a project.
WITH v AS (SELECT DISTINCT ON (file_id) * FROM file_versions),
     l AS (SELECT *, lower(sha256(content)) AS sha FROM v WHERE file_mode <> '120000' AND octet_length(content) > 0)
SELECT project, sha AS sha256,
       arg_min(repo_url, (committed_at, commit_seq, repo_url, revision, filepath)) AS first_repo,
       arg_min(revision, (committed_at, commit_seq, repo_url, revision, filepath)) AS first_revision,
       arg_min(filepath, (committed_at, commit_seq, repo_url, revision, filepath)) AS first_path,
       min(committed_at) AS first_committed_at,
       CAST(count(DISTINCT repo_url) AS BIGINT) AS n_repos, CAST(count(DISTINCT revision) AS BIGINT) AS n_revisions,
       CAST(count(DISTINCT filepath) AS BIGINT) AS n_paths
FROM l GROUP BY project, sha
