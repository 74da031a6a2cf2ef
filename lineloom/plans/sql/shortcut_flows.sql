-- uses: flows
-- A shortest detour starts with another flow of the same source and never returns to that source.
WITH RECURSIVE walks(origin, opening, node, hops) USING KEY (origin, opening, node) AS (
    SELECT src, dst, dst, 1 FROM flows
    UNION ALL
    SELECT DISTINCT w.origin, w.opening, dst, w.hops + 1 FROM walks w JOIN flows ON src = w.node
    ANTI JOIN recurring.walks seen
      ON seen.origin = w.origin AND seen.opening = w.opening AND seen.node = dst
    WHERE dst <> w.origin
)
SELECT src AS source_object_name, dst AS modified_object_name, min(hops) AS detour_hops
FROM flows JOIN walks ON origin = src AND node = dst AND opening <> dst
GROUP BY ALL
