-- Contents present in the history of at least two projects.
WITH v AS (SELECT DISTINCT ON (file_id) * FROM file_versions),
l AS (SELECT sha256(content) AS sha, project, filepath, committed_at FROM v
      WHERE file_mode <> '120000' AND octet_length(content) > 0)
SELECT sha AS sha256, list_sort(list_distinct(list(project))) AS projects,
       CAST(count(DISTINCT filepath) AS BIGINT) AS n_paths, min(committed_at) AS first_committed_at
FROM l GROUP BY sha HAVING count(DISTINCT project) >= 2
