-- uses: observed_records
SELECT COLUMNS('^referenc'), min(query_start_time) AS first_seen, max(query_start_time) AS last_seen
FROM observed_records
GROUP BY ALL
