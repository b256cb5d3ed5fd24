-- uses: weekly_activity as activity, growth_of_activity
SELECT period AS activity_week, * EXCLUDE (scope, period) FROM growth_of_activity
