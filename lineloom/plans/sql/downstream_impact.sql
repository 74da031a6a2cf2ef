-- uses: view_links
WITH RECURSIVE reached(object_name, hops, via_object) USING KEY (object_name) AS (
    SELECT 'PRD_RAW.SHARED.REFERENTIAL_VIDEO', 0, NULL::VARCHAR
    UNION ALL
    SELECT dst, min(hops) + 1, min(src) FROM reached JOIN view_links ON src = object_name
    WHERE dst NOT IN (SELECT object_name FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached WHERE hops > 0
