-- Recomputed git blob id of every file version and whether its revision's diff names that blob for its path.
WITH v AS (SELECT DISTINCT ON (file_id) file_id, repo_url, revision, filepath, blob_id, content FROM file_versions),
s AS (
    SELECT repo_url, revision, line_no, line,
           sum(CASE WHEN starts_with(line, 'diff --git a/') THEN 1 ELSE 0 END)
               OVER (PARTITION BY repo_url, revision ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM diff_lines),
g AS (
    SELECT DISTINCT repo_url, revision,
           regexp_extract(arg_min(line, line_no) FILTER (WHERE starts_with(line, 'diff --git a/')),
                          '^diff --git a/.* b/(.*)$', 1) AS path,
           nullif(regexp_extract(arg_min(line, line_no) FILTER (WHERE starts_with(line, 'index ')),
                                 '\.\.([0-9a-f]+)', 1), '') AS post_blob
    FROM s WHERE seg > 0 GROUP BY repo_url, revision, seg)
SELECT v.file_id,
       sha1(('blob ' || CAST(octet_length(v.content) AS VARCHAR))::BLOB || '\x00'::BLOB || v.content) AS computed_blob,
       sha1(('blob ' || CAST(octet_length(v.content) AS VARCHAR))::BLOB || '\x00'::BLOB || v.content) = v.blob_id AS blob_ok,
       EXISTS (SELECT 1 FROM g WHERE g.repo_url = v.repo_url AND g.revision = v.revision AND g.path = v.filepath
                                 AND g.post_blob = v.blob_id) AS in_diff
FROM v
