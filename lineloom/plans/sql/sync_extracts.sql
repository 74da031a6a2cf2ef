-- uses: checked_exports, named_exported_edges
WITH verdicts AS (
    SELECT extract_id, if(bool_and(is_valid), 'accepted', 'rejected') AS status,
           count(*) AS edge_rows, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked_exports GROUP BY extract_id
), credited AS (
    SELECT extract_id FROM named_exported_edges JOIN verdicts USING (extract_id)
    WHERE is_new AND status = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY type_name, qualified_name ORDER BY extracted_at, extract_id) = 1
)
SELECT *, (SELECT count(*) FROM credited c WHERE c.extract_id = v.extract_id) AS published
FROM verdicts v
