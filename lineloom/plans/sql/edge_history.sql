-- uses: snapshot_edges
WITH held AS (
    SELECT * EXCLUDE (extracted_at, snapshot), list(snapshot) AS seen
    FROM snapshot_edges GROUP BY ALL
), runs AS (
    SELECT * EXCLUDE (seen),
           list_min(list_filter(seen, lambda n: n >= opening AND NOT list_contains(seen, n + 1)))
               AS closing
    FROM held, unnest(seen) AS u(opening)
    WHERE NOT list_contains(seen, opening - 1)
), times AS (
    SELECT DISTINCT snowflake_host AS host, snapshot, extracted_at FROM snapshot_edges
)
SELECT runs.* EXCLUDE (opening, closing),
       a.extracted_at AS valid_from, b.extracted_at AS valid_to, closing - opening + 1 AS snapshots
FROM runs
JOIN times a ON a.host = snowflake_host AND a.snapshot = opening
LEFT JOIN times b ON b.host = snowflake_host AND b.snapshot = closing + 1
