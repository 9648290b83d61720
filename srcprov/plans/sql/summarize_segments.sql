-- One row per diff segment: new path, post-image blob and change flags.
WITH s AS (
    SELECT repo_url, revision, line_no, line,
           sum(CASE WHEN starts_with(line, 'diff --git a/') THEN 1 ELSE 0 END)
               OVER (PARTITION BY repo_url, revision ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM diff_lines),
g AS (
    SELECT repo_url, revision, seg,
           arg_min(line, line_no) FILTER (WHERE starts_with(line, 'diff --git a/')) AS marker,
           arg_min(line, line_no) FILTER (WHERE starts_with(line, 'index ')) AS idx,
           bool_or(starts_with(line, 'deleted file mode')) AS is_delete,
           bool_or(starts_with(line, 'new file mode')) AS is_new,
           bool_or(starts_with(line, 'new file mode 120000')
                   OR (starts_with(line, 'index ') AND ends_with(line, ' 120000'))) AS is_symlink,
           bool_or(starts_with(line, '+++ b/')) AS has_plus,
           bool_or(starts_with(line, '@@')) AS has_hunk,
           bool_or(starts_with(line, 'Binary files')) AS is_binary,
           bool_or(starts_with(line, 'index ')) AS has_index
    FROM s WHERE seg > 0 GROUP BY repo_url, revision, seg)
SELECT repo_url, revision, CAST(seg AS BIGINT) AS seg,
       regexp_extract(marker, '^diff --git a/.* b/(.*)$', 1) AS path,
       nullif(regexp_extract(idx, '\.\.([0-9a-f]+)', 1), '') AS post_blob,
       is_delete, is_new, is_symlink, has_plus, has_hunk, is_binary, NOT has_index AS mode_only
FROM g
