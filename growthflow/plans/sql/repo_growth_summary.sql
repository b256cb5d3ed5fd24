-- uses: repo_activity as activity, growth_of_activity
SELECT scope AS repo_name, period AS activity_month, * EXCLUDE (scope, period)
FROM growth_of_activity
