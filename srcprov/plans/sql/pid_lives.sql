-- Incarnations of every pid key: an exit notice ends a life and belongs to it.
WITH l AS (SELECT trace_id, line_no,
                  coalesce(TRY_CAST(nullif(regexp_extract(line, '^\[pid\s+([0-9]+)\]', 1), '') AS BIGINT), 0) AS pid,
                  regexp_matches(regexp_replace(line, '^\[pid\s+[0-9]+\]\s*', ''),
                                 '^\+\+\+ (exited with -?[0-9]+|killed by .*) \+\+\+') AS is_exit
           FROM trace_lines),
c AS (SELECT *, sum(CAST(is_exit AS INT)) OVER (PARTITION BY trace_id, pid ORDER BY line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - CAST(is_exit AS INT) AS life
      FROM l)
SELECT trace_id, pid, CAST(life AS BIGINT) AS life, min(line_no) AS first_line, max(line_no) AS last_line,
       CAST(count(*) AS BIGINT) AS n_lines
FROM c GROUP BY trace_id, pid, life
