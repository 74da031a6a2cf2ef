WITH RECURSIVE taints(object_name, tainted_at) AS (
    SELECT 'PRD_RAW.SHARED.REFERENTIAL_VIDEO', TIMESTAMPTZ '2025-02-17 00:00:00+00'
    UNION
    SELECT modified_object_name, query_start_time
    FROM taints JOIN access_history ON source_object_name = object_name
    WHERE query_start_time > tainted_at AND modified_object_name IS NOT NULL
)
SELECT object_name, min(tainted_at) AS tainted_at FROM taints GROUP BY ALL
