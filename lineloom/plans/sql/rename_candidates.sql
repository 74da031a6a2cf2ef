-- uses: missing_endpoints
-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
WITH pairs AS (
    SELECT m.type_name, m.qualified_name, c.qualified_name AS candidate_qualified_name,
           string_split(m.qualified_name, '/')[-1] AS a,
           string_split(c.qualified_name, '/')[-1] AS b
    FROM missing_endpoints m JOIN catalog_entities c
      ON m.type_name = c.type_name
     AND string_split(m.qualified_name, '/')[:-2] = string_split(c.qualified_name, '/')[:-2]
    WHERE abs(length(m.qualified_name) - length(c.qualified_name)) <= 2
), alphabets AS (
    SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS r(code)) AS bytes
    FROM pairs
)
SELECT type_name, qualified_name, candidate_qualified_name,
       levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
FROM alphabets
WHERE distance IN (1, 2)
QUALIFY row_number() OVER (
    PARTITION BY type_name, qualified_name ORDER BY distance, candidate_qualified_name) = 1
