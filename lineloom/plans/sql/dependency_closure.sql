-- uses: dependency_paths
SELECT * FROM dependency_paths WHERE ancestor_id <> descendant_id
