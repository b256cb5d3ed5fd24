-- uses: renamed_repo_activity as activity, growth_of_activity
SELECT scope AS current_name, period AS activity_month, * EXCLUDE (scope, period)
FROM growth_of_activity
