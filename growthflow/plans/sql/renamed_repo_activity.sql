-- uses: repo_activity, resolve_repo_names
SELECT DISTINCT coalesce(current_name, a.scope) AS scope, user_id, period, period_after
FROM repo_activity a LEFT JOIN resolve_repo_names ON repo_name = a.scope
