-- uses: build_process
SELECT type_name, qualified_name, guid FROM build_process
