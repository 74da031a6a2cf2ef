-- uses: lineage_view
SELECT DISTINCT
       concat_ws('.', ifnull(referenced_database, 'None'), ifnull(referenced_schema, 'None'),
                 referenced_object_name) AS src,
       concat_ws('.', referencing_database, referencing_schema, referencing_object_name) AS dst
FROM lineage_view
WHERE src <> dst
