SELECT host_url, count(guid) AS deleted_entities, count(DISTINCT type_name) AS deleted_types
FROM source_hosts LEFT JOIN catalog_entities ON starts_with(qualified_name || '/', host_url || '/')
WHERE retired_at IS NOT NULL
GROUP BY host_url
