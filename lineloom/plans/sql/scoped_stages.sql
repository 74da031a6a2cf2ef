SELECT * FROM storage_stages WHERE trim(stage_catalog, ' ') IN ('PRD_RAW', 'PRD_INT', 'PRD_PDT')
