-- uses: tag_access_edges
SELECT DISTINCT * FROM tag_access_edges
