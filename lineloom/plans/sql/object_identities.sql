-- uses: named_exported_edges
SELECT DISTINCT snowflake_host, o.database AS object_database, o.schema AS object_schema,
       o.name AS object_name, o.domain AS object_domain,
       o.type_name, o.qualified_name, o.display_name
FROM (SELECT snowflake_host, unnest([s, t]) AS o FROM named_exported_edges)
