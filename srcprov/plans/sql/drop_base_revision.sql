-- Every revision's tree written out, then compared with every drop.
WITH f AS (SELECT scan_id, substr(path, instr(path, '/') + 1) AS filepath, sha256(content) AS sha FROM scan_files
           WHERE NOT is_symlink AND octet_length(content) > 0 AND contains(path, '/')),
v AS (SELECT repo_url, revision, commit_seq, filepath, file_id,
             CASE WHEN file_mode = '120000' THEN '' ELSE sha256(content) END AS sha
      FROM file_versions WHERE repo_url IN (SELECT repo_url FROM repo_registry WHERE kind = 'project' AND trusted)),
r AS (SELECT repo_url, revision, min(commit_seq) AS seq FROM v GROUP BY ALL),
h AS (SELECT v.repo_url, v.filepath, v.file_id, v.sha, r.seq, r.revision FROM v JOIN r USING (repo_url, revision)
      WHERE v.filepath IN (SELECT filepath FROM f)),
tree AS (SELECT r.repo_url, r.seq, r.revision, h.filepath, arg_max(h.sha, (h.seq, h.revision, h.file_id)) AS sha
         FROM r JOIN h ON h.repo_url = r.repo_url AND (h.seq, h.revision) <= (r.seq, r.revision) GROUP BY ALL),
m AS (SELECT scan_id, repo_url, seq, revision, count(*) AS n FROM f JOIN tree USING (filepath, sha) GROUP BY ALL)
SELECT scan_id, repo_url, arg_min(revision, (-n, seq, revision)) AS base_revision, max(n) AS n_matched,
       (SELECT count(*) FROM f WHERE f.scan_id = m.scan_id) AS n_files
FROM m GROUP BY scan_id, repo_url
