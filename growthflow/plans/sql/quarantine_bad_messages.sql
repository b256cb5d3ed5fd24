-- uses: decoded_messages
SELECT msg_offset, value,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN (event_id || event_type || actor_login || repo_name || time_text) IS NULL
                THEN 'missing_field'
            ELSE 'bad_time'
       END AS reason,
       concat_ws(',', if(event_id IS NULL, 'event_id', NULL),
                 if(event_type IS NULL, 'event_type', NULL),
                 if(actor_login IS NULL, 'actor_login', NULL),
                 if(repo_name IS NULL, 'repo_name', NULL),
                 if(event_created_at IS NULL, 'event_created_at', NULL)) AS null_fields
FROM decoded_messages
WHERE NOT is_valid
