-- uses: reconcile_edges
SELECT referenced_object_domain, referencing_object_domain, outcome, count(*) AS edges,
       count(DISTINCT [process_type_name, process_qualified_name]) AS processes
FROM reconcile_edges
GROUP BY ALL
