-- content / deleted / empty for every revision of the diff log.
WITH s AS (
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
n AS (
    SELECT DISTINCT repo_url, revision, regexp_extract(line, '(?s)^[0-9]+\t[0-9]+\t(.+)$', 1) AS path
    FROM numstat_lines WHERE regexp_full_match(line, '(?s)[0-9]+\t[0-9]+\t.+')),
kept AS (
    SELECT DISTINCT g.repo_url, g.revision FROM g JOIN n USING (repo_url, revision, path)
    WHERE NOT is_delete AND NOT is_symlink AND has_plus),
r AS (SELECT repo_url, revision, bool_or(starts_with(line, 'index ')) AS has_index FROM diff_lines GROUP BY ALL)
SELECT r.repo_url, r.revision,
       CASE WHEN k.repo_url IS NOT NULL THEN 'content' WHEN has_index THEN 'deleted' ELSE 'empty' END AS status
FROM r LEFT JOIN kept k USING (repo_url, revision)
