-- uses: named_view_edges
WITH wanted AS (
    SELECT DISTINCT type_name, qualified_name, true AS is_wanted
    FROM named_view_edges WHERE source_known AND target_known
), managed AS (
    SELECT type_name, qualified_name, count(*) AS copies
    FROM catalog_entities
    WHERE type_name IN ('Process', 'SnowflakeStageLoadProcess')
      AND starts_with(qualified_name, 'snowflake_query_from_snowflake://wh.example/')
    GROUP BY ALL
)
SELECT type_name, qualified_name,
       CASE WHEN copies IS NULL THEN 'insert' WHEN is_wanted THEN 'keep' ELSE 'delete' END
           AS merge_action,
       ifnull(copies, 0) AS existing_entities
FROM wanted FULL JOIN managed USING (type_name, qualified_name)
