-- uses: dependency_links, dependency_paths
WITH RECURSIVE stuck AS (
    SELECT descendant_id FROM dependency_paths
    WHERE ancestor_id IN (
        SELECT ancestor_id FROM dependency_paths WHERE ancestor_id = descendant_id)
), walks(object_id, steps) AS (
    SELECT unnest([referenced_object_id, referencing_object_id]), 0 FROM object_dependencies
    UNION
    SELECT dst, steps + 1 FROM walks JOIN dependency_links ON src = object_id
    WHERE dst NOT IN (FROM stuck)
)
SELECT object_id, max(steps) FILTER (NOT blocked) AS wave, blocked
FROM (SELECT *, object_id IN (FROM stuck) AS blocked FROM walks WHERE object_id IS NOT NULL)
GROUP BY ALL
