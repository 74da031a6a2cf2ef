-- uses: flows
SELECT split_part(src, '.', 1) AS source_database,
       row_number() OVER (PARTITION BY source_database ORDER BY count(*) DESC, src)::INT
           AS source_rank,
       src AS source_object_name, count(*) AS targets
FROM flows
GROUP BY src
QUALIFY source_rank <= 10
