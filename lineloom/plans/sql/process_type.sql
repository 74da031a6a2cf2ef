-- uses: named_view_edges
SELECT COLUMNS('^referenc'), stage_url, dependency_type, type_name AS process_type_name
FROM named_view_edges
