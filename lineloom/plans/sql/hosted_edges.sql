-- uses: lineage_view
SELECT *, 'wh.example' AS snowflake_host FROM lineage_view
