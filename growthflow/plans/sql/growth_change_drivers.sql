-- uses: state_counts
SELECT a.activity_month,
       a.new_users - b.new_users AS new_effect,
       a.resurrected_users - b.resurrected_users AS resurrected_effect,
       b.churned_users - a.churned_users AS churn_effect,
       new_effect + resurrected_effect + churn_effect AS net_effect,
       CASE greatest(abs(new_effect), abs(resurrected_effect), abs(churn_effect))
            WHEN 0 THEN NULL
            WHEN abs(new_effect) THEN 'new'
            WHEN abs(resurrected_effect) THEN 'resurrected'
            ELSE 'churned'
       END AS main_driver
FROM state_counts a JOIN state_counts b ON a.activity_month = b.activity_month + INTERVAL 1 YEAR
