-- uses: flows, allowed_objects
WITH RECURSIVE walks(origin, node, hidden) USING KEY (origin, node) AS (
    SELECT src, dst, 0 FROM flows
    WHERE src IN (FROM allowed_objects) AND dst NOT IN (FROM allowed_objects)
    UNION ALL
    SELECT DISTINCT w.origin, dst, w.hidden + 1 FROM walks w JOIN flows ON src = w.node
    ANTI JOIN recurring.walks seen ON seen.origin = w.origin AND seen.node = dst
    WHERE src NOT IN (FROM allowed_objects)
)
SELECT origin AS source_object_name, node AS modified_object_name, hidden AS hidden_objects,
       [origin, node] IN (SELECT [src, dst] FROM flows) AS also_direct
FROM walks
WHERE node IN (FROM allowed_objects) AND origin <> node
