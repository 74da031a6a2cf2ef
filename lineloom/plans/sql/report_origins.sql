-- uses: catalog_links
WITH RECURSIVE behind(report, node, hops) USING KEY (report, node) AS (
    SELECT dst[2], src, 1 FROM catalog_links WHERE dst[1] = 'bi_report'
    UNION ALL
    SELECT DISTINCT b.report, src, b.hops + 1 FROM behind b JOIN catalog_links ON dst = b.node
    ANTI JOIN recurring.behind seen ON seen.report = b.report AND seen.node = src
)
SELECT report AS report_qualified_name, node[1] AS origin_type_name,
       node[2] AS origin_qualified_name, hops
FROM behind WHERE node[1] IN ('snowflake_stage', 'sql_table')
