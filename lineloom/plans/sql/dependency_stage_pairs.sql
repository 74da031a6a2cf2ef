-- uses: remap_domains, scoped_stages
SELECT d.* REPLACE (
           coalesce(referenced_database, stage_catalog) AS referenced_database,
           coalesce(referenced_schema, stage_schema) AS referenced_schema),
       stage_url,
       stage_name = referencing_object_name AS same_name
FROM remap_domains d, scoped_stages
