-- Every message with its five fields, and the text from which its time was read.
WITH documents AS (
    SELECT *, try_cast(try(decode(value)) AS JSON) AS document FROM event_messages
),
fields AS (
    SELECT * EXCLUDE (document), coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           document ->> '$.event_id' AS event_id, document ->> '$.event_type' AS event_type,
           document ->> '$.actor_login' AS actor_login, document ->> '$.repo_name' AS repo_name,
           document ->> '$.event_created_at' AS time_text
    FROM documents
),
parts AS (
    SELECT *, regexp_extract(
        time_text,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM fields
)
SELECT * EXCLUDE (part),
       try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(part.sign || part.hours AS INTEGER) * 60
           + try_cast(part.sign || part.minutes AS INTEGER), 0)) AS event_created_at,
       (event_id || event_type || actor_login || repo_name || event_created_at) IS NOT NULL
           AS is_valid
FROM parts
