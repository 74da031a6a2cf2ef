SELECT guid, type_name, qualified_name, CASE
    WHEN starts_with(qualified_name || '/', 'https://bi.example/') THEN 'host'
    WHEN starts_with(folded, 'https://bi.example') THEN 'lookalike'
    ELSE 'embedded'
END AS match_kind
FROM (
    SELECT *, translate(qualified_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS folded
    FROM catalog_entities
)
WHERE contains(folded, 'https://bi.example')
