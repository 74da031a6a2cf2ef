-- uses: flows
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM flows QUALIFY size >= 4
)
SELECT a.dst AS target_a, b.dst AS target_b, count(*) AS shared_sources,
       count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.src = b.src AND a.dst < b.dst
GROUP BY ALL
HAVING 10 * count(*) >= 7 * (min(a.size + b.size) - count(*))
