-- Snapshot files with a listed source extension.
WITH e AS (SELECT repo_url, tag, path,
                  lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS ext FROM snapshot_files)
SELECT repo_url, tag, path, ext FROM e
WHERE ext IN ('.c', '.cc', '.cpp', '.cxx', '.c++', '.h', '.hh', '.hpp', '.hxx', '.l', '.qml', '.s', '.txx', '.y',
              '.dts', '.dtsi', '.cs', '.groovy', '.java', '.jsp', '.scala', '.as', '.js', '.php', '.py')
