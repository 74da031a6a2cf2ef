-- uses: named_view_edges
SELECT COLUMNS('^referenc'), stage_url, dependency_type,
       name AS process_name, qualified_name AS process_qualified_name
FROM named_view_edges
