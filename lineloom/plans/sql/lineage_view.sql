-- uses: declared_edges, access_edges
SELECT * FROM declared_edges UNION BY NAME SELECT * FROM access_edges
