-- uses: activity_by_rule as activity, growth_of_activity
SELECT scope AS rule, period AS activity_month, * EXCLUDE (scope, period) FROM growth_of_activity
QUALIFY period <= max(period) FILTER (active_users > 0) OVER (PARTITION BY scope)
