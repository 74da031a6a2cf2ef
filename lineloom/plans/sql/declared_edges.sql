-- uses: resolve_stage, backfill_location
SELECT * FROM (SELECT * FROM resolve_stage UNION SELECT * FROM backfill_location)
WHERE referenced_object_name NOT LIKE '%_SI_STO%'
