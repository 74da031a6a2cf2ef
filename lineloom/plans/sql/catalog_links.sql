-- uses: listed_ends
SELECT DISTINCT [i.type_name, i.qualified_name] AS src, [o.type_name, o.qualified_name] AS dst
FROM listed_ends i JOIN listed_ends o USING (process_guid)
WHERE i.side = 'input' AND o.side = 'output'
  AND i.type_name || i.qualified_name || o.type_name || o.qualified_name IS NOT NULL
