-- uses: contributions, user_states
WITH volumes AS (
    SELECT month, state, coalesce(n, 0) AS made,
           lag(coalesce(n, 0), 1, 0) OVER (PARTITION BY user_id ORDER BY month) AS made_before
    FROM user_states
    LEFT JOIN (SELECT user_id, month, count(*) AS n FROM contributions GROUP BY ALL)
        USING (user_id, month)
)
SELECT month AS activity_month, CAST(sum(made) AS BIGINT) AS contributions,
       CAST(sum(if(state = 'new', made, 0)) AS BIGINT) AS "new",
       CAST(sum(if(state = 'resurrected', made, 0)) AS BIGINT) AS resurrected,
       CAST(sum(least(made, made_before)) AS BIGINT) AS retained,
       CAST(sum(if(state = 'retained', greatest(made - made_before, 0), 0)) AS BIGINT) AS expansion,
       CAST(sum(if(state = 'retained', greatest(made_before - made, 0), 0)) AS BIGINT)
           AS contraction,
       CAST(sum(if(state = 'churned', made_before, 0)) AS BIGINT) AS churned,
       ("new" + resurrected + expansion) / nullif(contraction + churned, 0) AS quick_ratio
FROM volumes
GROUP BY month
