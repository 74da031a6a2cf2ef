-- uses: lineage_view
SELECT * FROM lineage_view
