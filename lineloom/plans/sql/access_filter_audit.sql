-- uses: deny_rules
SELECT reason, count(*) AS records, count(DISTINCT [s, t]) AS name_pairs
FROM (
    SELECT s, t, CASE
        WHEN s IS NULL THEN 'no_source'
        WHEN t IS NULL THEN 'no_target'
        WHEN s = t THEN 'self_loop'
        WHEN s NOT LIKE 'PRD_%' THEN 'source_prefix'
        ELSE coalesce(
            (SELECT arg_min(label, priority) FROM deny_rules
             WHERE s LIKE pattern OR t LIKE pattern),
            'kept')
    END AS reason
    FROM (SELECT source_object_name AS s, modified_object_name AS t FROM access_history)
)
GROUP BY reason
