-- Landing delay per repository: rows, max, late count, lower median.
WITH v AS (SELECT DISTINCT ON (file_id) repo_url,
                  CAST(floor((epoch_us(ingested_at) - epoch_us(committed_at)) / 1000000.0) AS BIGINT) AS lag
           FROM file_versions)
SELECT repo_url, CAST(count(*) AS BIGINT) AS n_rows, max(lag) AS max_lag_s,
       CAST(count(*) FILTER (WHERE lag > 30 * 86400) AS BIGINT) AS n_late,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_lag_s
FROM v GROUP BY repo_url
