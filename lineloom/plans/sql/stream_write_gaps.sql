SELECT * FROM (
    SELECT modified_object_name, query_start_time AS silent_since,
           lead(query_start_time) OVER (PARTITION BY modified_object_name ORDER BY query_start_time)
               AS resumed_at
    FROM (SELECT DISTINCT modified_object_name, query_start_time FROM access_history)
    WHERE modified_object_name IS NOT NULL
)
WHERE epoch_us(coalesce(resumed_at, (SELECT max(query_start_time) FROM access_history)))
    - epoch_us(silent_since) > 691200000000
