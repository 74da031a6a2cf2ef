-- uses: search_hits
SELECT h.guid, if(c.guid IS NULL, 'not_found', 'deleted') AS outcome, c.type_name, c.qualified_name,
       count(DISTINCT page_id) AS page_count
FROM search_hits h LEFT JOIN catalog_entities c ON c.guid = h.guid
WHERE keywords = 'https://charts.example'
GROUP BY ALL
