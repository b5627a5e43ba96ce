-- uses: institution_pages_extract
WITH batch AS (
    SELECT * EXCLUDE (crawl_id, page, position, load_date) FROM institution_pages_extract
    WHERE institution_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY institution_id ORDER BY (load_date, crawl_id, page, position) DESC) = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM institutions ANTI JOIN batch USING (institution_id)
