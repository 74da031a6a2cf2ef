-- uses: flow_paths
SELECT origin AS object_name, min(node) AS group_name, count(*) AS group_size
FROM (SELECT origin, node FROM flow_paths INTERSECT SELECT node, origin FROM flow_paths)
GROUP BY origin
