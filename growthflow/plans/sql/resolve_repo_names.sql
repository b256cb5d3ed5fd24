WITH RECURSIVE usable AS (
    SELECT * FROM repo_renames WHERE old_name <> new_name AND renamed_at IS NOT NULL
),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY renamed_at DESC, new_name) = 1
),
walk(repo_name, current_name, hops, last_renamed_at) AS (
    SELECT name, name, 0, CAST(NULL AS TIMESTAMP)
    FROM (SELECT old_name AS name FROM usable UNION SELECT new_name FROM usable)
    UNION ALL
    SELECT repo_name, new_name, hops + 1, renamed_at
    FROM walk JOIN latest ON old_name = current_name
    WHERE hops = 0 OR renamed_at > last_renamed_at
)
SELECT * FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY repo_name)
