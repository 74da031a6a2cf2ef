SELECT host_url, type_name, source_kind, count(*) AS entities,
       count(DISTINCT qualified_name) AS distinct_names, max(updated_at) AS last_updated
FROM (
    SELECT *, CASE WHEN regexp_matches(qualified_name, '^[A-Za-z]+://')
                   THEN array_to_string(string_split(qualified_name, '/')[:3], '/') END AS host_url
    FROM catalog_entities
) LEFT JOIN source_hosts USING (host_url)
GROUP BY ALL
