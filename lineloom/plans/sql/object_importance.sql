-- uses: flows
WITH RECURSIVE nodes AS (
    SELECT node, count(src) AS sources, count(*) OVER () AS n
    FROM (SELECT src AS node FROM flows UNION SELECT dst FROM flows) LEFT JOIN flows ON dst = node
    GROUP BY node
), scores(step, node, sources, n, score) AS (
    SELECT 0, node, sources, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, sources, n,
           0.15::DOUBLE / n
               + 0.85::DOUBLE * (ifnull(received, 0) + sum(if(sources = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT src AS node, sum(score / sources) AS received
        FROM flows JOIN scores ON node = dst GROUP BY src
    ) USING (node)
    WHERE step < 20
)
SELECT node AS object_name, score AS importance FROM scores WHERE step = 20
