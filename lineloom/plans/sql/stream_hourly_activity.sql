SELECT to_timestamp(epoch_us(query_start_time) // 3600000000 * 3600) AS hour_start,
       split_part(source_object_name, '.', 1) AS source_database,
       count(*) AS records, count(modified_object_name) AS write_records
FROM (SELECT DISTINCT * EXCLUDE (user_name, loaded_at) FROM access_history)
WHERE source_object_name IS NOT NULL
GROUP BY ALL
