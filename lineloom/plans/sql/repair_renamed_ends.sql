-- uses: apply_catalog_changes, listed_ends
WITH survivors AS (
    SELECT DISTINCT o.type_name, o.qualified_name, m.type_name AS new_type,
           m.qualified_name AS new_name
    FROM catalog_entities o JOIN apply_catalog_changes m USING (guid)
), moves AS (
    SELECT * FROM survivors ANTI JOIN apply_catalog_changes USING (type_name, qualified_name)
    QUALIFY count(*) OVER (PARTITION BY type_name, qualified_name) = 1
        AND new_type || new_name IS NOT NULL
), ends AS (
    SELECT *, ifnull(new_name, qualified_name) AS final_name
    FROM listed_ends LEFT JOIN moves USING (type_name, qualified_name)
), spellings AS (
    SELECT process_guid,
           'snowflake_query_from_' || string_agg(qualified_name, '_to_' ORDER BY side) AS old_spelling,
           'snowflake_query_from_' || string_agg(final_name, '_to_' ORDER BY side) AS new_spelling
    FROM ends GROUP BY ALL
    HAVING count(*) = 2 AND count(qualified_name) = 2 AND count(DISTINCT side) = 2
)
SELECT process_guid, side, list_position, e.qualified_name AS old_qualified_name,
       new_type AS type_name, new_name AS qualified_name,
       if(p.qualified_name = old_spelling, new_spelling, p.qualified_name) AS process_qualified_name
FROM ends e LEFT JOIN spellings USING (process_guid) JOIN apply_catalog_changes p ON guid = process_guid
WHERE new_name IS NOT NULL
