WITH marked AS (
    SELECT *, query_start_time > lag(query_start_time) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM access_history
    WHERE user_name IS NOT NULL AND modified_object_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_name ORDER BY query_start_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY query_start_time) AS n
    FROM marked
)
SELECT user_name, min(query_start_time) AS session_start, max(query_start_time) AS session_end,
       count(DISTINCT query_id) AS statements, count(DISTINCT modified_object_name) AS targets
FROM numbered
GROUP BY user_name, n
