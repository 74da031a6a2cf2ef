-- uses: named_view_edges
SELECT DISTINCT type_name, qualified_name, name, COLUMNS('^(in|out)put_'), guid
FROM named_view_edges
