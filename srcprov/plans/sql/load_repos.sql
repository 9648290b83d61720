-- Registry project sections with defaults applied.
SELECT section, project, repo_url, priority, coalesce(enabled, false) AS enabled, coalesce(trusted, false) AS trusted,
       coalesce(ignore_dirs, []::VARCHAR[]) AS ignore_dirs
FROM repo_registry WHERE kind = 'project'
