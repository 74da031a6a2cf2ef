SELECT guid, type_name, qualified_name, name FROM catalog_entities
WHERE starts_with(qualified_name || '/', 'https://bi.example/')
