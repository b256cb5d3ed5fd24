-- uses: state_runs
SELECT CAST(n AS INTEGER) AS months_away,
       count(*) FILTER (length = n AND NOT is_open) AS comebacks,
       count(*) FILTER (length = n AND is_open) AS still_away,
       count(*) FILTER (length > n OR NOT is_open) AS at_risk,
       comebacks / nullif(at_risk, 0) AS comeback_rate
FROM (SELECT *, unnest(generate_series(1, length)) AS n FROM state_runs WHERE NOT active)
GROUP BY n
