SELECT guid, type_name, qualified_name,
       first(guid) OVER (PARTITION BY type_name, qualified_name ORDER BY updated_at DESC, guid)
           AS kept_guid
FROM catalog_entities
QUALIFY guid <> kept_guid
