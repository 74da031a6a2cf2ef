-- uses: edge_history
SELECT * FROM edge_history
WHERE valid_from <= TIMESTAMPTZ '2025-02-10 00:00:00+00'
  AND (valid_to <= TIMESTAMPTZ '2025-02-10 00:00:00+00') IS NOT TRUE
