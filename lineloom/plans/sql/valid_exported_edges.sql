-- uses: checked_exports
SELECT * EXCLUDE (is_valid) FROM checked_exports WHERE is_valid
