-- uses: lineage_view
SELECT * FROM lineage_view
WHERE referenced_object_name LIKE 'REFERENTIAL_VIDEO'
   OR referencing_object_name LIKE 'REFERENTIAL_VIDEO'
