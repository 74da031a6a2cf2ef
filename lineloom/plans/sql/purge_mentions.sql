-- uses: catalog_search
SELECT guid, type_name, qualified_name, name
FROM catalog_entities SEMI JOIN catalog_search USING (guid)
