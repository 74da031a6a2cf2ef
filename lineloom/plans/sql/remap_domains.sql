-- uses: scope_filter
SELECT * REPLACE (
    if(referenced_object_domain = 'INTEGRATION', 'STAGE', referenced_object_domain)
        AS referenced_object_domain,
    if(referencing_object_domain = 'STAGE', 'TABLE', referencing_object_domain)
        AS referencing_object_domain)
FROM scope_filter
