SELECT stage_catalog, stage_schema, stage_name, stage_url FROM storage_stages
