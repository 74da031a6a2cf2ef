-- uses: flow_records
SELECT source_object_name, modified_object_name, min(query_start_time) AS first_seen,
       max(query_start_time) AS last_seen, count(DISTINCT query_id) AS statements,
       CASE WHEN max(loaded_at) < TIMESTAMPTZ '2025-02-17 00:00:00+00' THEN 'kept'
            WHEN min(loaded_at) < TIMESTAMPTZ '2025-02-17 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS merge_result
FROM flow_records
GROUP BY ALL
