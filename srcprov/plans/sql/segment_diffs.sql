-- Diff-log lines inside a per-file segment, with the running segment number.
WITH s AS (
    SELECT repo_url, revision, line_no, line,
           sum(CASE WHEN starts_with(line, 'diff --git a/') THEN 1 ELSE 0 END)
               OVER (PARTITION BY repo_url, revision ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM diff_lines)
SELECT repo_url, revision, line_no, CAST(seg AS BIGINT) AS seg, line FROM s WHERE seg > 0
