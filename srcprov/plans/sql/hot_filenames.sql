-- Top file names per project by versions, with distinct contents.
WITH v AS (SELECT DISTINCT ON (file_id) project, regexp_extract(filepath, '([^/]*)$', 1) AS filename,
                  sha256(content) AS sha FROM file_versions),
     g AS (SELECT project, filename, count(*) AS n_versions, count(DISTINCT sha) AS n_contents FROM v GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY n_versions DESC, filename) AS rank FROM g)
SELECT project, filename, CAST(n_versions AS BIGINT) AS n_versions, CAST(n_contents AS BIGINT) AS n_contents,
       CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20
