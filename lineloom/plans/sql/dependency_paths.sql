-- uses: dependency_links
WITH RECURSIVE reached(ancestor_id, descendant_id, hops) USING KEY (ancestor_id, descendant_id) AS (
    SELECT src, dst, 1 FROM dependency_links
    UNION ALL
    SELECT DISTINCT r.ancestor_id, dst, r.hops + 1
    FROM reached r JOIN dependency_links ON src = r.descendant_id
    ANTI JOIN recurring.reached seen
      ON seen.ancestor_id = r.ancestor_id AND seen.descendant_id = dst
)
SELECT * FROM reached
