-- uses: state_runs
SELECT *, product(if(at_risk = 0, 1, 1 - churned_users / at_risk)) OVER (ORDER BY spell_months)
              AS survival
FROM (
    SELECT CAST(n AS INTEGER) AS spell_months,
           count(*) FILTER (length > n OR NOT is_open) AS at_risk,
           count(*) FILTER (length = n AND NOT is_open) AS churned_users
    FROM (SELECT *, unnest(generate_series(1, length)) AS n FROM state_runs WHERE run = 1)
    GROUP BY n
)
