-- uses: column_lineage
WITH pairs AS (
    SELECT DISTINCT [[r.object_name, ifnull(r.object_domain, 'TABLE')],
                     [m.object_name, ifnull(m.object_domain, 'TABLE')]] AS pair
    FROM access_statements, unnest(objects_read) AS a(r), unnest(objects_modified) AS b(m)
    WHERE r.object_name <> m.object_name AND r.object_name LIKE 'PRD_%'
), named AS (
    SELECT pair, list_transform(pair, lambda o: [
        replace(replace(lower('snowflake_' || o[2]), ' ', '_'), 'materialized_', ''),
        printf('snowflake://wh.example/databases/%s/schemas/%s/%ss/%s%s', split_part(o[1], '.', 1),
               split_part(o[1], '.', 2), lower(o[2]), if(o[2] = 'STAGE', '@', ''),
               split_part(o[1], '.', 3))]) AS ends
    FROM pairs
    WHERE NOT list_bool_or(list_transform(pair,
        lambda o: regexp_matches(o[1], '(?s)"|.(EVENTS|AVSESSIONS|VISITS).|TEMP.')))
), known AS (
    SELECT [type_name, qualified_name] FROM catalog_entities
), entries AS (
    SELECT DISTINCT
           if('STAGE' IN (pair[1][2], pair[2][2]), 'SnowflakeStageLoadProcess', 'Process') AS type_name,
           printf('snowflake_query_from_%s_to_%s', ends[1][2], ends[2][2]) AS qualified_name,
           source_column, target_column
    FROM named JOIN column_lineage ON source_object = pair[1][1] AND target_object = pair[2][1]
    WHERE ends[1] IN (FROM known) AND ends[2] IN (FROM known)
)
SELECT *, if([type_name, qualified_name] IN (FROM known), 'updated', 'inserted') AS merge_result
FROM entries
