-- uses: daily_activity as activity, growth_of_activity
SELECT period AS activity_day, * EXCLUDE (scope, period) FROM growth_of_activity
