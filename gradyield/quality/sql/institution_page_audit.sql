-- uses: institution_page_results
WITH kinds AS (
    SELECT *, CASE WHEN results IS NULL THEN 'failed'
                   WHEN len(results) = 0 THEN 'empty'
                   WHEN bool_or(len(results) = 0)
                        OVER (PARTITION BY crawl_id ORDER BY page) THEN 'cut off'
                   ELSE 'used' END AS kind
    FROM institution_page_results
)
SELECT load_date, count(*) AS pages,
       count(*) FILTER (kind = 'failed') AS failed_pages,
       count(*) FILTER (kind = 'empty') AS empty_pages,
       count(*) FILTER (kind = 'cut off') AS cut_off_pages,
       count(*) FILTER (kind = 'used') AS used_pages,
       coalesce(sum(len(results)) FILTER (kind = 'used'), 0)::BIGINT AS records_used,
       coalesce(sum(len(results)) FILTER (kind = 'cut off'), 0)::BIGINT AS records_cut_off
FROM kinds GROUP BY ALL
