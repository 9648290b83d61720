-- Decimal change-list lines: added, deleted, path.
SELECT repo_url, revision, line_no,
       CAST(regexp_extract(line, '^([0-9]+)\t([0-9]+)\t(.+)$', 1) AS BIGINT) AS added,
       CAST(regexp_extract(line, '^([0-9]+)\t([0-9]+)\t(.+)$', 2) AS BIGINT) AS deleted,
       regexp_extract(line, '^([0-9]+)\t([0-9]+)\t(.+)$', 3) AS path
FROM numstat_lines WHERE regexp_matches(line, '^[0-9]+\t[0-9]+\t.+$', 's')
