-- uses: new_processes
SELECT guid, type_name, qualified_name, name FROM catalog_entities
UNION ALL
SELECT guid, type_name, qualified_name, name FROM new_processes
