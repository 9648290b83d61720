-- Merge when a 'Merge:' header line precedes the first segment marker.
SELECT repo_url, revision,
       CASE WHEN min(line_no) FILTER (WHERE starts_with(line, 'Merge:')) IS NOT NULL
             AND (min(line_no) FILTER (WHERE starts_with(line, 'diff --git')) IS NULL
                  OR min(line_no) FILTER (WHERE starts_with(line, 'Merge:'))
                     < min(line_no) FILTER (WHERE starts_with(line, 'diff --git')))
            THEN 'merge' ELSE 'normal' END AS revision_type
FROM diff_lines GROUP BY repo_url, revision
