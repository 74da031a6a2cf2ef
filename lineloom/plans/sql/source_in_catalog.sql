-- uses: named_view_edges
SELECT COLUMNS('^referenc'), stage_url, dependency_type, snowflake_host
FROM named_view_edges WHERE source_known
