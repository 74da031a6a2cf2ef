-- uses: named_exported_edges
-- What the upload batches hold. How the processes are shared among batches is left open.
SELECT DISTINCT type_name, qualified_name, name,
       input_qualified_name, s.name AS input_name, output_qualified_name, t.name AS output_name
FROM named_exported_edges WHERE is_new
