-- uses: named_observed_edges
SELECT DISTINCT type_name, qualified_name, name, COLUMNS('^(in|out)put_'), guid
FROM named_observed_edges WHERE is_new
