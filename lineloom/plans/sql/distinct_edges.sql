-- uses: tag_access_edges
SELECT *, count(*) AS records FROM tag_access_edges GROUP BY ALL
