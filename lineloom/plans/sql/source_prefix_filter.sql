-- uses: scan_access_history
SELECT * FROM scan_access_history WHERE source_object_name LIKE 'PRD_%'
