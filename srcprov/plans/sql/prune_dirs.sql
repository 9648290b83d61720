-- Snapshot files outside the directories the registry ignores for their repository.
WITH ig AS (SELECT repo_url, flatten(list(coalesce(ignore_dirs, []))) AS dirs FROM repo_registry
            WHERE kind = 'project' AND repo_url IS NOT NULL GROUP BY repo_url),
f AS (SELECT repo_url, tag, path,
             CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS dir,
             string_split(path, '/') AS parts FROM snapshot_files)
SELECT f.repo_url, f.tag, f.path FROM f LEFT JOIN ig USING (repo_url)
WHERE NOT coalesce(list_bool_or(list_transform(ig.dirs, lambda e:
          CASE WHEN strpos(e, '/') > 0 THEN f.dir = e ELSE list_contains(f.parts[1:len(f.parts) - 1], e) END)), false)
