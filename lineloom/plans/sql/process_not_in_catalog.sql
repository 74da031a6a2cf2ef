-- uses: build_process
SELECT * FROM build_process ANTI JOIN catalog_entities USING (type_name, qualified_name)
