WITH RECURSIVE types AS (
    SELECT * FROM entity_types WHERE type_name <> 'SnowflakeStageLoadProcess'
    UNION ALL
    SELECT 'SnowflakeStageLoadProcess', ['DataSet', 'Process']
), parents AS (
    SELECT type_name AS child, unnest(super_types) AS parent FROM types
), kinship(type_name, descendant) AS (
    SELECT type_name, type_name
    FROM (SELECT type_name FROM types UNION SELECT parent FROM parents
          UNION SELECT type_name FROM catalog_entities)
    WHERE type_name IS NOT NULL
    UNION
    SELECT type_name, child FROM kinship JOIN parents ON parent = descendant
)
SELECT k.type_name, count(guid) FILTER (k.type_name = descendant) AS direct_entities,
       count(guid) AS all_entities
FROM kinship k LEFT JOIN catalog_entities c ON c.type_name = descendant
GROUP BY ALL
