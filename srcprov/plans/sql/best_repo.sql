-- Per key held by several repositories: best non-merge repository and the repository kept.
WITH v AS (SELECT DISTINCT ON (file_id) file_id, repo_url, project, revision, commit_seq, is_merge, filepath,
                  file_mode, octet_length(content) AS size, sha256(content) AS sha FROM file_versions),
reg AS (SELECT repo_url, coalesce(CAST(min(priority) AS BIGINT), 2147483648) AS rk FROM repo_registry
        WHERE kind = 'project' AND repo_url IS NOT NULL GROUP BY repo_url),
n AS (SELECT DISTINCT repo_url, revision, regexp_extract(line, '(?s)^[0-9]+\t[0-9]+\t(.+)$', 1) AS filepath
      FROM numstat_lines WHERE regexp_full_match(line, '(?s)[0-9]+\t[0-9]+\t.+')),
own AS (SELECT project, revision, arg_min(repo_url, (rk, repo_url)) AS owner
        FROM (SELECT DISTINCT project, revision, repo_url FROM v) h JOIN reg USING (repo_url) GROUP BY ALL),
k AS (SELECT v.*, reg.repo_url IS NOT NULL AS registered, coalesce(reg.rk, 2147483648) AS rk
      FROM v JOIN n USING (repo_url, revision, filepath) LEFT JOIN reg USING (repo_url)
             LEFT JOIN own USING (project, revision)
      WHERE file_mode <> '120000' AND size > 0 AND (reg.repo_url IS NULL OR own.owner = v.repo_url)),
fp AS (SELECT * FROM k QUALIFY NOT is_merge OR (is_merge, commit_seq, revision, repo_url)
           = min((is_merge, commit_seq, revision, repo_url)) OVER (PARTITION BY project, filepath, sha)),
multi AS (SELECT project, sha, filepath FROM fp GROUP BY ALL HAVING count(DISTINCT repo_url) > 1),
nm AS (SELECT project, sha, filepath, arg_min(repo_url, (rk, repo_url)) AS nm_repo, min(rk) AS nm_rk
       FROM fp WHERE registered AND NOT is_merge GROUP BY ALL),
mg AS (SELECT project, sha, filepath, arg_min(repo_url, (rk, repo_url)) AS mg_repo, min(rk) AS mg_rk
       FROM fp WHERE registered AND is_merge GROUP BY ALL),
pick AS (SELECT multi.*, nm.nm_repo,
                CASE WHEN nm.nm_repo IS NULL THEN mg.mg_repo WHEN mg.mg_rk < nm.nm_rk THEN mg.mg_repo
                     ELSE nm.nm_repo END AS best
         FROM multi LEFT JOIN nm USING (project, sha, filepath) LEFT JOIN mg USING (project, sha, filepath))
SELECT project, sha AS sha256, filepath, nm_repo AS nonmerge_best, best FROM pick
