-- uses: refreshed_activity as activity, growth_of_activity
SELECT period AS activity_month, * EXCLUDE (scope, period) FROM growth_of_activity
