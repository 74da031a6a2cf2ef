-- uses: view_links
WITH RECURSIVE ties AS (
    SELECT src, dst FROM view_links UNION SELECT dst, src FROM view_links
), labels(object_name, component_name) USING KEY (object_name) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT dst, min(l.component_name)
    FROM labels l JOIN ties ON src = l.object_name
    JOIN recurring.labels held ON held.object_name = dst
    WHERE l.component_name < held.component_name
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_name) AS component_size FROM labels
