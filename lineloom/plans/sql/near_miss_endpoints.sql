-- uses: missing_endpoints
SELECT m.type_name, m.qualified_name, c.guid AS catalog_guid, c.type_name AS catalog_type_name,
       c.qualified_name AS catalog_qualified_name,
       CASE WHEN m.type_name <> c.type_name THEN 'type' WHEN m.p = c.p THEN 'case' ELSE 'folder' END
           AS cause
FROM (SELECT *, string_split(lower(qualified_name), '/') AS p FROM missing_endpoints) m
JOIN (SELECT *, string_split(lower(qualified_name), '/') AS p FROM catalog_entities) c
  ON m.p[:7] = c.p[:7] AND m.p[9:] = c.p[9:]
WHERE len(m.p) >= 9
