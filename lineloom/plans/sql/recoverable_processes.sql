-- uses: named_view_edges
WITH objects AS (
    SELECT DISTINCT type_name, qualified_name, string_split(lower(qualified_name), '/') AS p
    FROM catalog_entities WHERE starts_with(type_name, 'snowflake_')
), sole AS (
    SELECT * FROM objects
    QUALIFY count(*) OVER (PARTITION BY p[:7], p[9:]) = 1
        AND type_name = 'snowflake_' || replace(replace(p[8][:-2], ' ', '_'), 'materialized_', '')
), ends AS (
    SELECT name, s, t, string_split(lower(s.qualified_name), '/') AS sp,
           string_split(lower(t.qualified_name), '/') AS tp
    FROM named_view_edges
), respelled AS (
    SELECT name,
           ifnull(a.type_name, s.type_name) AS input_type_name,
           ifnull(a.qualified_name, s.qualified_name) AS input_qualified_name,
           ifnull(b.type_name, t.type_name) AS output_type_name,
           ifnull(b.qualified_name, t.qualified_name) AS output_qualified_name
    FROM ends
    LEFT JOIN sole a ON a.p[:7] = sp[:7] AND a.p[9:] = sp[9:]
    LEFT JOIN sole b ON b.p[:7] = tp[:7] AND b.p[9:] = tp[9:]
), known AS (
    SELECT [type_name, qualified_name] FROM catalog_entities
), processes AS (
    SELECT DISTINCT *,
           if('snowflake_stage' IN (input_type_name, output_type_name),
              'SnowflakeStageLoadProcess', 'Process') AS type_name,
           printf('snowflake_query_from_%s_to_%s', input_qualified_name, output_qualified_name)
               AS qualified_name
    FROM respelled
    WHERE [input_type_name, input_qualified_name] IN (FROM known)
      AND [output_type_name, output_qualified_name] IN (FROM known)
)
SELECT *, '-' || md5(type_name || ':' || qualified_name) AS guid
FROM processes ANTI JOIN named_view_edges USING (type_name, qualified_name)
WHERE [type_name, qualified_name] NOT IN (FROM known)
