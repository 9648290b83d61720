-- Merge rows whose content at the same path appeared earlier in the project's history order.
WITH v AS (SELECT DISTINCT ON (file_id) file_id, project, repo_url, revision, commit_seq, is_merge, filepath,
                  sha256(content) AS sha FROM file_versions),
f AS (SELECT project, filepath, sha,
             arg_min(file_id, (is_merge, commit_seq, revision, repo_url, file_id)) AS first_id,
             arg_min(repo_url, (is_merge, commit_seq, revision, repo_url, file_id)) AS first_repo,
             arg_min(revision, (is_merge, commit_seq, revision, repo_url, file_id)) AS first_revision
      FROM v GROUP BY project, filepath, sha)
SELECT v.file_id, v.project, v.filepath, f.first_repo, f.first_revision
FROM v JOIN f USING (project, filepath, sha) WHERE v.is_merge AND v.file_id <> f.first_id
