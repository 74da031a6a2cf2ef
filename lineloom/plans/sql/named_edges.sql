-- uses: hosted_edges, valid_exported_edges
-- The warehouse's own edges (extract_id is null) and the exported ones, with all their names.
WITH ends AS (
    SELECT *, list_transform(
        [[referenced_database, referenced_schema, referenced_object_name, referenced_object_domain],
         [referencing_database, referencing_schema, referencing_object_name,
          referencing_object_domain]],
        lambda o: {
            'database': o[1], 'schema': o[2], 'name': o[3], 'domain': o[4],
            'type_name':
                replace(replace(lower('snowflake_' || o[4]), ' ', '_'), 'materialized_', ''),
            'qualified_name': printf(
                'snowflake://%s/databases/%s/schemas/%s/%ss/%s%s', snowflake_host,
                ifnull(o[1], 'None'), ifnull(o[2], 'None'), lower(o[4]),
                if(o[4] = 'STAGE', '@', ''), o[3]),
            'display_name':
                lower(printf('%s.%s.%s', ifnull(o[1], 'None'), ifnull(o[2], 'None'), o[3]))
        }) AS pair
    FROM (SELECT * FROM hosted_edges UNION ALL BY NAME SELECT * FROM valid_exported_edges)
), named AS (
    SELECT * EXCLUDE (pair), pair[1] AS s, pair[2] AS t,
           if('STAGE' IN (pair[1].domain, pair[2].domain), 'SnowflakeStageLoadProcess', 'Process')
               AS type_name,
           printf('snowflake_query_from_%s_to_%s', pair[1].qualified_name, pair[2].qualified_name)
               AS qualified_name,
           printf('Snowflake custom ingestion from %s to %s', pair[1].display_name,
                  pair[2].display_name) AS name
    FROM ends
), known AS (
    SELECT [type_name, qualified_name] FROM catalog_entities
), marked AS (
    SELECT *,
           [s.type_name, s.qualified_name] IN (FROM known) AS source_known,
           [t.type_name, t.qualified_name] IN (FROM known) AS target_known,
           [type_name, qualified_name] IN (FROM known) AS process_known
    FROM named
)
SELECT *,
       '-' || md5(type_name || ':' || qualified_name) AS guid,
       s.type_name AS input_type_name, s.qualified_name AS input_qualified_name,
       t.type_name AS output_type_name, t.qualified_name AS output_qualified_name,
       source_known AND target_known AND NOT process_known AS is_new
FROM marked
