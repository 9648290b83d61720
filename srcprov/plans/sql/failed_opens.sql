-- Paths a build looked for and never found, with attempts and whether some successful open resolved to them.
WITH l AS (
    SELECT trace_id, line_no,
           coalesce(TRY_CAST(nullif(regexp_extract(line, '^\[pid\s+([0-9]+)\]', 1), '') AS BIGINT), 0) AS pid_key,
           regexp_replace(line, '^\[pid\s+[0-9]+\]\s*', '') AS body
    FROM trace_lines),
e AS (
    SELECT trace_id, line_no, pid_key, body,
           coalesce(nullif(regexp_extract(body, '^<\.\.\. ([A-Za-z0-9_]+) resumed>', 1), ''),
                    nullif(regexp_extract(body, '^([A-Za-z0-9_]+)\(', 1), '')) AS call,
           CASE WHEN regexp_matches(body, '^<\.\.\. [A-Za-z0-9_]+ resumed>') THEN 'resumed'
                WHEN regexp_matches(body, '<unfinished \.\.\.>\s*$') THEN 'unfinished' ELSE 'complete' END AS phase,
           TRY_CAST(nullif(regexp_extract(body, '\)\s*=\s*(-?[0-9]+)(?:<(.*)>)?(?:\s.*)?$', 1), '') AS BIGINT) AS ret,
           nullif(regexp_extract(body, '\)\s*=\s*(-?[0-9]+)(?:<(.*)>)?(?:\s.*)?$', 2), '') AS resolved
    FROM l),
ev AS (SELECT * FROM e WHERE call IN ('open', 'openat', 'chdir', 'fchdir', 'getcwd', 'rename', 'clone', 'vfork')),
halves AS (
    SELECT *, lead(phase) OVER w AS n_phase, lead(call) OVER w AS n_call, lead(ret) OVER w AS n_ret,
           lead(resolved) OVER w AS n_resolved
    FROM ev WHERE phase IN ('unfinished', 'resumed')
    WINDOW w AS (PARTITION BY trace_id, pid_key ORDER BY line_no)),
found AS (
    SELECT DISTINCT trace_id, resolved FROM ev
    WHERE phase = 'complete' AND call IN ('open', 'openat') AND ret >= 0 AND resolved IS NOT NULL
    UNION
    SELECT DISTINCT trace_id, n_resolved FROM halves
    WHERE phase = 'unfinished' AND n_phase = 'resumed' AND n_call = call AND call IN ('open', 'openat')
      AND n_ret >= 0 AND n_resolved IS NOT NULL),
failed AS (
    SELECT trace_id, line_no, regexp_extract(body, '"((?:[^"\\]|\\.)*)"', 1) AS arg,
           regexp_extract(body, '\)\s*=\s*-1\s+([A-Z][A-Z0-9_]*)', 1) AS error
    FROM ev
    WHERE phase = 'complete' AND call IN ('open', 'openat') AND ret = -1 AND regexp_matches(body, '"((?:[^"\\]|\\.)*)"')),
g AS (SELECT trace_id, arg, error, count(*) AS attempts, min(line_no) AS first_line FROM failed
      WHERE error <> '' GROUP BY ALL)
SELECT g.trace_id, g.arg, g.error, CAST(g.attempts AS BIGINT) AS attempts, g.first_line,
       EXISTS (SELECT 1 FROM found f WHERE f.trace_id = g.trace_id
                                    AND (f.resolved = g.arg OR ends_with(f.resolved, '/' || g.arg))) AS found_later
FROM g
