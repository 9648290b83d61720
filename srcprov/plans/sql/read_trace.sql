-- Trace lines with a result or an interrupted call.
SELECT trace_id, line_no, line FROM trace_lines
WHERE contains(line, '=') OR contains(line, 'unfinished')
