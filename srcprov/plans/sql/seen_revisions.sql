-- Revisions already ingested: fingerprinted, empty or deleted.
WITH v AS (SELECT DISTINCT ON (file_id) file_id, repo_url, project, revision, commit_seq, is_merge, filepath,
                  file_mode, octet_length(content) AS size, sha256(content) AS sha FROM file_versions),
reg AS (SELECT repo_url, coalesce(CAST(min(priority) AS BIGINT), 2147483648) AS rk FROM repo_registry
        WHERE kind = 'project' AND repo_url IS NOT NULL GROUP BY repo_url),
n AS (SELECT DISTINCT repo_url, revision, regexp_extract(line, '(?s)^[0-9]+\t[0-9]+\t(.+)$', 1) AS filepath
      FROM numstat_lines WHERE regexp_full_match(line, '(?s)[0-9]+\t[0-9]+\t.+')),
own AS (SELECT project, revision, arg_min(repo_url, (rk, repo_url)) AS owner
        FROM (SELECT DISTINCT project, revision, repo_url FROM v) h JOIN reg USING (repo_url) GROUP BY ALL),
k AS (SELECT v.*, reg.repo_url IS NOT NULL AS registered, coalesce(reg.rk, 2147483648) AS rk
      FROM v JOIN n USING (repo_url, revision, filepath) LEFT JOIN reg USING (repo_url)
             LEFT JOIN own USING (project, revision)
      WHERE file_mode <> '120000' AND size > 0 AND (reg.repo_url IS NULL OR own.owner = v.repo_url)),
fp AS (SELECT * FROM k QUALIFY NOT is_merge OR (is_merge, commit_seq, revision, repo_url)
           = min((is_merge, commit_seq, revision, repo_url)) OVER (PARTITION BY project, filepath, sha)),
s AS (
    SELECT repo_url, revision, line_no, line,
           sum(CASE WHEN starts_with(line, 'diff --git a/') THEN 1 ELSE 0 END)
               OVER (PARTITION BY repo_url, revision ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM diff_lines),
g AS (
    SELECT repo_url, revision, seg,
           regexp_extract(arg_min(line, line_no) FILTER (WHERE starts_with(line, 'diff --git a/')),
                          '^diff --git a/.* b/(.*)$', 1) AS path,
           bool_or(starts_with(line, 'deleted file mode')) AS is_delete,
           bool_or(starts_with(line, 'new file mode 120000')
                   OR (starts_with(line, 'index ') AND ends_with(line, ' 120000'))) AS is_symlink,
           bool_or(starts_with(line, '+++ b/')) AS has_plus
    FROM s WHERE seg > 0 GROUP BY repo_url, revision, seg),
content AS (
    SELECT DISTINCT g.repo_url, g.revision FROM g JOIN n ON n.repo_url = g.repo_url AND n.revision = g.revision
                                                       AND n.filepath = g.path
    WHERE NOT is_delete AND NOT is_symlink AND has_plus),
r AS (SELECT repo_url, revision, bool_or(starts_with(line, 'index ')) AS has_index FROM diff_lines GROUP BY ALL),
status AS (SELECT r.repo_url, r.revision,
                  CASE WHEN c.repo_url IS NOT NULL THEN 'content' WHEN has_index THEN 'deleted' ELSE 'empty' END AS status
           FROM r LEFT JOIN content c USING (repo_url, revision))
SELECT DISTINCT repo_url, revision FROM fp
UNION
SELECT repo_url, revision FROM status WHERE status IN ('empty', 'deleted')
