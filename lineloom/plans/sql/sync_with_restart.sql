-- uses: named_observed_edges, observed_records
SELECT type_name, qualified_name, name, CASE
    WHEN min(loaded_at) < TIMESTAMPTZ '2025-01-20 00:00:00+00' THEN 1
    WHEN min(loaded_at) < TIMESTAMPTZ '2025-02-10 00:00:00+00' THEN 2
    ELSE 3
END AS run_number
FROM named_observed_edges NATURAL JOIN observed_records
WHERE is_new
GROUP BY ALL
