-- uses: declared_edges, access_edges
SELECT COLUMNS('_(database|schema|name)$'),
       if(count(DISTINCT origin) = 2, 'both', min(origin)) AS provenance,
       count(*) AS edge_rows
FROM (
    SELECT *, 'declared' AS origin FROM declared_edges
    UNION ALL BY NAME
    SELECT *, 'observed' AS origin FROM access_edges
)
GROUP BY ALL
