-- uses: named_observed_edges
WITH announced AS (
    SELECT [type_name, qualified_name] AS entity, min(changed_at) AS moment
    FROM catalog_changes WHERE change_type = 'CREATE' GROUP BY ALL
)
SELECT DISTINCT type_name, qualified_name, greatest(a.moment, b.moment) AS ready_at
FROM named_observed_edges
LEFT JOIN announced a ON a.entity = if(source_known, NULL, [s.type_name, s.qualified_name])
LEFT JOIN announced b ON b.entity = if(target_known, NULL, [t.type_name, t.qualified_name])
WHERE NOT process_known AND NOT (source_known AND target_known)
  AND (source_known OR a.moment IS NOT NULL) AND (target_known OR b.moment IS NOT NULL)
