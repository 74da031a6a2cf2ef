-- uses: flows
WITH written AS (
    SELECT modified_object_name AS name, max(query_start_time) AS latest
    FROM access_history GROUP BY ALL
)
SELECT src AS source_object_name, dst AS modified_object_name,
       s.latest AS source_written_at, t.latest AS target_written_at,
       (epoch_us(s.latest) - epoch_us(t.latest)) / 3600e6 AS hours_behind
FROM flows JOIN written s ON s.name = src JOIN written t ON t.name = dst
WHERE hours_behind > 168
