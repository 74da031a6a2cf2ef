SELECT * EXCLUDE (e), e.type_name, e.qualified_name
FROM (
    SELECT guid AS process_guid, 'input' AS side,
           generate_subscripts(inputs, 1)::INT AS list_position, unnest(inputs) AS e
    FROM catalog_entities
    UNION ALL
    SELECT guid, 'output', generate_subscripts(outputs, 1)::INT, unnest(outputs)
    FROM catalog_entities
)
