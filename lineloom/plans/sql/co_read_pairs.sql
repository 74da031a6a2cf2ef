WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS readers
    FROM (SELECT DISTINCT query_id, source_object_name AS name FROM access_history)
)
SELECT a.name AS object_a, b.name AS object_b, count(*) AS statements,
       count(*) / min(a.readers) AS share_of_a, count(*) / min(b.readers) AS share_of_b
FROM reads a JOIN reads b ON a.query_id = b.query_id AND a.name < b.name
GROUP BY ALL
HAVING count(*) >= 5
