-- uses: snapshot_edges
WITH latest AS (
    SELECT snowflake_host, times[2] AS previous_at, times[1] AS current_at
    FROM (
        SELECT snowflake_host, list(DISTINCT extracted_at ORDER BY extracted_at DESC) AS times
        FROM snapshot_edges GROUP BY ALL
    )
    WHERE len(times) >= 2
)
SELECT snowflake_host, COLUMNS('^referenc'), stage_url, dependency_type, previous_at, current_at,
       min(if(extracted_at = current_at, 'added', 'removed')) AS edge_change
FROM snapshot_edges JOIN latest USING (snowflake_host)
WHERE extracted_at IN (previous_at, current_at)
GROUP BY ALL
HAVING count(*) = 1
