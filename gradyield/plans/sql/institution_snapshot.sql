-- uses: institution_pages_extract
WITH seen AS (
    SELECT DATE '0001-01-01' AS load_date, * FROM institutions
    UNION ALL
    SELECT * EXCLUDE (crawl_id, page, position) FROM institution_pages_extract
    WHERE institution_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY institution_id, load_date ORDER BY (crawl_id, page, position) DESC) = 1
)
SELECT * EXCLUDE (load_date), load_timestamp AS valid_from,
       lead(load_timestamp) OVER (PARTITION BY institution_id ORDER BY load_timestamp) AS valid_to
FROM seen s
WHERE NOT EXISTS (
    SELECT 1 FROM seen e
    WHERE e.institution_id = s.institution_id
      AND e.load_date < s.load_date AND e.load_timestamp >= s.load_timestamp)
