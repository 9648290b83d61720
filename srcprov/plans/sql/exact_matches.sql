-- Identical upstream versions of each scanned file and the best one (trusted first, then priority).
WITH reg AS (SELECT repo_url, min(priority) AS pr, bool_or(coalesce(trusted, false)) AS tr FROM repo_registry
             WHERE kind = 'project' AND repo_url IS NOT NULL GROUP BY repo_url),
u AS (SELECT DISTINCT ON (file_id) repo_url, revision, filepath, sha256(content) AS sha FROM file_versions
      WHERE file_mode <> '120000' AND octet_length(content) > 0),
h AS (SELECT u.*, coalesce(reg.tr, false) AS tr, coalesce(CAST(reg.pr AS BIGINT), 2147483648) AS rk
      FROM u LEFT JOIN reg USING (repo_url)),
f AS (SELECT scan_file_id, sha256(content) AS sha FROM scan_files WHERE NOT is_symlink AND octet_length(content) > 0),
s AS (SELECT sha, count(DISTINCT (repo_url, revision, filepath)) AS n_hits, bool_or(tr) AS trusted_hit,
             arg_min(repo_url, (NOT tr, rk, repo_url, revision, filepath)) AS best_repo,
             arg_min(revision, (NOT tr, rk, repo_url, revision, filepath)) AS best_revision,
             arg_min(filepath, (NOT tr, rk, repo_url, revision, filepath)) AS best_path
      FROM h WHERE sha IN (SELECT sha FROM f) GROUP BY sha)
SELECT f.scan_file_id, CAST(s.n_hits AS BIGINT) AS n_hits, s.trusted_hit, s.best_repo, s.best_revision, s.best_path
FROM f JOIN s USING (sha)
