-- uses: column_lineage
WITH RECURSIVE links AS (
    SELECT [source_object, source_column] AS src, [target_object, target_column] AS dst
    FROM column_lineage WHERE src <> dst
), reached(node, origin, hops) USING KEY (node, origin) AS (
    SELECT dst, src, 1 FROM links WHERE src NOT IN (SELECT dst FROM links)
    UNION ALL
    SELECT DISTINCT dst, r.origin, r.hops + 1 FROM reached r JOIN links ON src = r.node
    ANTI JOIN recurring.reached seen ON seen.node = dst AND seen.origin = r.origin
)
SELECT node[1] AS target_object, node[2] AS target_column,
       origin[1] AS origin_object, origin[2] AS origin_column, hops
FROM reached
