-- uses: listed_ends
WITH objects AS (
    SELECT string_split(qualified_name, '/') AS p,
           (SELECT list(DISTINCT side) FROM listed_ends e
            WHERE e.type_name = o.type_name AND e.qualified_name = o.qualified_name) AS sides
    FROM (SELECT DISTINCT type_name, qualified_name FROM catalog_entities) o
    WHERE regexp_matches(qualified_name, '^snowflake://[^/]+/databases/[^/]+/schemas/[^/]+/')
)
SELECT p[3] AS host_name, p[5] AS database_name, p[7] AS schema_name, count(*) AS object_count,
       count(*) FILTER (list_contains(sides, 'output')) AS with_upstream,
       count(*) FILTER (list_contains(sides, 'input')) AS with_downstream,
       count(sides) / count(*) AS coverage
FROM objects
GROUP BY ALL
