-- uses: search_hits
SELECT guid, type_name, qualified_name, name, fetched_at AS last_seen,
       count(*) OVER (PARTITION BY guid) AS sightings
FROM search_hits
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
