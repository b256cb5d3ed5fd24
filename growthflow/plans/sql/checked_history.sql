-- Every history row with the reason for rejecting it, null if it is valid.
SELECT user_id, activity_month,
       CASE WHEN coalesce(user_id, '') = '' THEN 'no_user'
            WHEN coalesce(activity_month, '') = '' THEN 'no_month'
            WHEN NOT regexp_full_match(activity_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 OR starts_with(activity_month, '0000')
                 OR try_cast(activity_month AS DATE) IS NULL THEN 'bad_month'
       END AS reason
FROM history_rows
