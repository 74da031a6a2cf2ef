-- uses: view_links
WITH RECURSIVE reached(object_name, root_name, hops) USING KEY (object_name, root_name) AS (
    SELECT dst, src, 1 FROM view_links WHERE src NOT IN (SELECT dst FROM view_links)
    UNION ALL
    SELECT DISTINCT dst, r.root_name, r.hops + 1
    FROM reached r JOIN view_links ON src = r.object_name
    ANTI JOIN recurring.reached seen ON seen.object_name = dst AND seen.root_name = r.root_name
)
SELECT * FROM reached
