SELECT stage_id, stage_url, guid AS path_guid, qualified_name AS path_qualified_name
FROM storage_stages
LEFT JOIN (SELECT * FROM catalog_entities WHERE type_name = 'storage_path')
  ON starts_with(rtrim(stage_url, '/') || '/', rtrim(qualified_name, '/') || '/')
WHERE stage_url IS NOT NULL AND deleted IS NULL
QUALIFY row_number() OVER (
    PARTITION BY stage_id ORDER BY length(rtrim(qualified_name, '/')) DESC, guid) = 1
