-- uses: scan_dependencies
SELECT * FROM scan_dependencies
WHERE trim(referencing_database, ' ') IN ('PRD_RAW', 'PRD_INT', 'PRD_PDT')
