-- uses: catalog_links
WITH RECURSIVE tagged(node, tag, hops) USING KEY (node, tag) AS (
    SELECT DISTINCT [type_name, qualified_name], tag, 0
    FROM catalog_entities, unnest(classifications) AS u(tag) WHERE tag IS NOT NULL
    UNION ALL
    SELECT DISTINCT dst, t.tag, t.hops + 1 FROM tagged t JOIN catalog_links ON src = t.node
    ANTI JOIN recurring.tagged seen ON seen.node = dst AND seen.tag = t.tag
)
SELECT node[1] AS type_name, node[2] AS qualified_name, tag AS classification, hops FROM tagged
