SELECT guid, type_name, qualified_name, CASE
    WHEN starts_with(qualified_name || '/', 'sql://ledger.example/') THEN 'host'
    WHEN len(list_filter(list_concat(inputs, outputs),
             lambda e: starts_with(e.qualified_name || '/', 'sql://ledger.example/'))) > 0
        THEN 'reference'
END AS reason
FROM catalog_entities
WHERE reason IS NOT NULL
