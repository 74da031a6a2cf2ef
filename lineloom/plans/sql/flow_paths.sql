-- uses: flows
WITH RECURSIVE reached(origin, node) AS (
    SELECT src, dst FROM flows
    UNION
    SELECT origin, dst FROM reached JOIN flows ON src = node
)
SELECT * FROM reached
