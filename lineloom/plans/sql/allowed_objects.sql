-- uses: logged_objects, deny_rules
SELECT object_name FROM logged_objects
WHERE NOT EXISTS (SELECT 1 FROM deny_rules WHERE object_name LIKE pattern)
