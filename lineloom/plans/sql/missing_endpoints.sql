-- uses: named_view_edges
SELECT o.type_name, o.qualified_name,
       count(*) FILTER (is_source) AS as_source,
       count(*) FILTER (NOT is_source) AS as_target,
       count(*) FILTER (other_known) AS sole_blocker
FROM (
    SELECT s AS o, true AS is_source, target_known AS other_known
    FROM named_view_edges WHERE NOT source_known
    UNION ALL
    SELECT t, false, source_known FROM named_view_edges WHERE NOT target_known
)
GROUP BY ALL
