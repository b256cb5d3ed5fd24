-- uses: contributions
WITH users AS (SELECT repo_name, month, user_id, count(*) AS made FROM contributions GROUP BY ALL),
ranked AS (
    SELECT *, sum(made) OVER (PARTITION BY repo_name, month) AS total,
           sum(made) OVER (PARTITION BY repo_name, month ORDER BY made DESC, user_id) - made
               AS ahead
    FROM users
)
SELECT repo_name, month AS activity_month, CAST(sum(made) AS BIGINT) AS contributions,
       count(*) AS contributors, count(*) FILTER (2 * ahead < total) AS core_contributors,
       max(made) / sum(made) AS top_share
FROM ranked
GROUP BY repo_name, month
