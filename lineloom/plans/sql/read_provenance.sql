WITH reads AS (
    SELECT DISTINCT query_id, query_start_time, source_object_name FROM access_history
    WHERE source_object_name IS NOT NULL AND modified_object_name IS NOT NULL
), writes AS (
    SELECT modified_object_name, query_start_time AS written_at, max(query_id) AS writer_query_id
    FROM access_history GROUP BY ALL
)
SELECT reads.*, writer_query_id, written_at
FROM reads ASOF LEFT JOIN writes
  ON source_object_name = modified_object_name AND query_start_time > written_at
