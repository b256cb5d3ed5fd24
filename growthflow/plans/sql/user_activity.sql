-- uses: contributions
SELECT user_id, month AS activity_month FROM contributions GROUP BY ALL
