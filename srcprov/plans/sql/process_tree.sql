-- Parent, creating line and depth of every child of a successful clone/vfork (first return wins).
WITH RECURSIVE l AS (
    SELECT trace_id, line_no,
           coalesce(TRY_CAST(nullif(regexp_extract(line, '^\[pid\s+([0-9]+)\]', 1), '') AS BIGINT), 0) AS pid_key,
           regexp_replace(line, '^\[pid\s+[0-9]+\]\s*', '') AS body
    FROM trace_lines),
f AS (
    SELECT trace_id, line_no, pid_key, TRY_CAST(regexp_extract(body, '\)\s*=\s*(-?[0-9]+)', 1) AS BIGINT) AS ret
    FROM l
    WHERE (regexp_matches(body, '^(clone|vfork)\(') AND NOT regexp_matches(body, '<unfinished \.\.\.>\s*$'))
       OR regexp_matches(body, '^<\.\.\. (clone|vfork) resumed>')),
e AS (SELECT trace_id, ret AS child, arg_min(pid_key, line_no) AS parent, min(line_no) AS at
      FROM f WHERE ret > 0 GROUP BY trace_id, ret),
d(trace_id, child, depth) AS (
    SELECT trace_id, child, 1 FROM e
    WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.trace_id = e.trace_id AND p.child = e.parent)
    UNION ALL
    SELECT e.trace_id, e.child, d.depth + 1 FROM e JOIN d ON e.trace_id = d.trace_id AND e.parent = d.child)
SELECT e.trace_id, e.child, e.parent, e.at, CAST(d.depth AS BIGINT) AS depth
FROM e JOIN d USING (trace_id, child)
