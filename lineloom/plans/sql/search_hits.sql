WITH lists AS (
    SELECT page_id, keywords, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.value[*]') END AS items
    FROM search_pages
), items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT * EXCLUDE (item), item ->> 'id' AS guid, item ->> 'entityType' AS type_name,
       item ->> 'qualifiedName' AS qualified_name, item ->> 'name' AS name
FROM items
WHERE (item ->> 'id') IS NOT NULL
