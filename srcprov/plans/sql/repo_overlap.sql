-- Shared and exclusive distinct contents of every repository pair of a project.
WITH v AS (SELECT DISTINCT ON (file_id) * FROM file_versions),
h AS (SELECT DISTINCT project, repo_url, sha256(content) AS sha FROM v
      WHERE file_mode <> '120000' AND octet_length(content) > 0),
n AS (SELECT project, repo_url, count(*) AS n FROM h GROUP BY ALL),
s AS (SELECT a.project, a.repo_url AS repo_a, b.repo_url AS repo_b, count(*) AS shared
      FROM h a JOIN h b ON a.project = b.project AND a.sha = b.sha AND a.repo_url < b.repo_url GROUP BY ALL)
SELECT s.project, s.repo_a, s.repo_b, CAST(shared AS BIGINT) AS shared, CAST(na.n - shared AS BIGINT) AS only_a,
       CAST(nb.n - shared AS BIGINT) AS only_b, CAST(shared AS DOUBLE) / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.project = s.project AND na.repo_url = s.repo_a
       JOIN n nb ON nb.project = s.project AND nb.repo_url = s.repo_b
