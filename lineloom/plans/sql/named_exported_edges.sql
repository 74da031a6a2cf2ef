-- uses: named_edges
SELECT * FROM named_edges WHERE extract_id IS NOT NULL
