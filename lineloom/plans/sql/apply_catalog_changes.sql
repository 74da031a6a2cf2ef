-- uses: stream_catalog_state
WITH effective AS (
    SELECT * FROM stream_catalog_state s
    WHERE NOT EXISTS (
        SELECT 1 FROM catalog_entities c WHERE c.guid = s.guid AND c.updated_at >= s.changed_at)
)
SELECT guid, type_name, qualified_name, name, updated_at, 'kept' AS merge_result
FROM catalog_entities ANTI JOIN effective USING (guid)
UNION ALL
SELECT guid, type_name, qualified_name, name, changed_at,
       if(guid IN (SELECT guid FROM catalog_entities), 'updated', 'inserted')
FROM effective WHERE NOT is_deleted
