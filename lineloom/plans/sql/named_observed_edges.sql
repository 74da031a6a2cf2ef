-- uses: named_view_edges, access_edges
SELECT * FROM named_view_edges NATURAL JOIN access_edges
