SELECT guid, change_id, changed_at, change_type = 'DELETE' AS is_deleted,
       type_name, qualified_name, name
FROM catalog_changes
WHERE change_type IN ('CREATE', 'UPDATE', 'DELETE')
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY changed_at DESC, change_id DESC) = 1
