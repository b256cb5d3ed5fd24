-- Every month from the first to the last with a contribution.
-- uses: contributions
SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
FROM contributions
