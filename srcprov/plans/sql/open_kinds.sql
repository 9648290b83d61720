-- Successful opens (complete, or interrupted and resumed) classified DIR / CREATE / OPEN, with the base-path test.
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
           nullif(regexp_extract(body, '\)\s*=\s*(-?[0-9]+)(?:<(.*)>)?(?:\s.*)?$', 2), '') AS resolved,
           list_filter(string_split(regexp_extract(body, '"((?:[^"\\]|\\.)*)",\s*([A-Z0-9_|]+)', 2), '|'),
                       lambda f: starts_with(f, 'O_')) AS flags
    FROM l),
ev AS (SELECT * FROM e WHERE call IN ('open', 'openat', 'chdir', 'fchdir', 'getcwd', 'rename', 'clone', 'vfork')),
h AS (
    SELECT *, lead(phase) OVER w AS n_phase, lead(call) OVER w AS n_call, lead(line_no) OVER w AS n_line,
           lead(ret) OVER w AS n_ret, lead(resolved) OVER w AS n_resolved
    FROM ev WHERE phase IN ('unfinished', 'resumed')
    WINDOW w AS (PARTITION BY trace_id, pid_key ORDER BY line_no)),
opens AS (
    SELECT trace_id, line_no, flags, resolved FROM ev
    WHERE phase = 'complete' AND call IN ('open', 'openat') AND ret >= 0 AND resolved IS NOT NULL
    UNION ALL
    SELECT trace_id, n_line, flags, n_resolved FROM h
    WHERE phase = 'unfinished' AND n_phase = 'resumed' AND n_call = call AND call IN ('open', 'openat')
      AND n_ret >= 0 AND n_resolved IS NOT NULL),
n AS (
    SELECT o.*, r.base_path,
           coalesce(nullif(list_reduce(string_split(o.resolved, '/'), lambda acc, x:
               CASE WHEN x IN ('', '.') THEN acc WHEN x = '..' THEN regexp_replace(acc, '/[^/]*$', '')
                    ELSE acc || '/' || x END, ''), ''), '/') AS path
    FROM opens o JOIN trace_runs r USING (trace_id))
SELECT trace_id, line_no, path,
       CASE WHEN list_contains(flags, 'O_DIRECTORY') THEN 'DIR'
            WHEN (list_contains(flags, 'O_RDWR') OR list_contains(flags, 'O_WRONLY')) AND list_contains(flags, 'O_CREAT')
                 AND (list_contains(flags, 'O_EXCL') OR list_contains(flags, 'O_TRUNC')) THEN 'CREATE'
            ELSE 'OPEN' END AS kind,
       path = base_path OR starts_with(path, base_path || '/') AS in_base
FROM n
