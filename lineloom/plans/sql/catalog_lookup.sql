-- uses: object_identities, build_processes
SELECT type_name, qualified_name, entity_kind,
       count(guid) > 0 AS in_catalog, count(guid) AS match_count, min(guid) AS guid
FROM (
    SELECT type_name, qualified_name, 'object' AS entity_kind FROM object_identities
    UNION
    SELECT type_name, qualified_name, 'process' FROM build_processes
) LEFT JOIN catalog_entities USING (type_name, qualified_name)
GROUP BY ALL
