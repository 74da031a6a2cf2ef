-- uses: backfill_location
SELECT * FROM backfill_location WHERE referenced_object_name NOT LIKE '%_SI_STO%'
