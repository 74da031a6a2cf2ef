-- uses: named_view_edges
SELECT COLUMNS('^referenc'), stage_url, dependency_type,
       type_name AS process_type_name, qualified_name AS process_qualified_name,
       CASE WHEN is_new THEN 'new'
            WHEN NOT source_known THEN 'missing_source'
            WHEN NOT target_known THEN 'missing_target'
            ELSE 'already_exists' END AS outcome
FROM named_view_edges
