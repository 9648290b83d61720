-- Changed files, distinct text files and text share per revision.
SELECT repo_url, revision,
       CAST(count(*) FILTER (WHERE regexp_matches(line, '^([0-9]+\t[0-9]+|-\t-)\t.+$', 's')) AS BIGINT) AS n_changed,
       CAST(count(DISTINCT CASE WHEN regexp_matches(line, '^[0-9]+\t[0-9]+\t.+$', 's')
                 THEN regexp_extract(line, '^[0-9]+\t[0-9]+\t(.+)$', 1) END) AS BIGINT) AS n_text,
       CASE WHEN count(*) FILTER (WHERE regexp_matches(line, '^([0-9]+\t[0-9]+|-\t-)\t.+$', 's')) > 0
            THEN count(DISTINCT CASE WHEN regexp_matches(line, '^[0-9]+\t[0-9]+\t.+$', 's')
                 THEN regexp_extract(line, '^[0-9]+\t[0-9]+\t(.+)$', 1) END)::DOUBLE
                 / count(*) FILTER (WHERE regexp_matches(line, '^([0-9]+\t[0-9]+|-\t-)\t.+$', 's')) END AS text_share
FROM numstat_lines GROUP BY repo_url, revision
