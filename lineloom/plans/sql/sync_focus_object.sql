-- uses: named_view_edges
SELECT DISTINCT type_name, qualified_name, name, COLUMNS('^(in|out)put_'), guid
FROM named_view_edges
WHERE is_new AND (s.name LIKE 'REFERENTIAL_VIDEO' OR t.name LIKE 'REFERENTIAL_VIDEO')
