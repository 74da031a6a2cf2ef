-- uses: listed_ends
SELECT * FROM listed_ends ANTI JOIN catalog_entities USING (type_name, qualified_name)
