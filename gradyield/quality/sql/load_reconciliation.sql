-- uses: institution_pages_extract, projection_transform, layoff_transform
WITH loads AS (
    SELECT DISTINCT 'institutions' AS feed, load_date::TIMESTAMP AS load_time,
           (SELECT count(*) FROM institutions) AS stored
    FROM institution_pages
    UNION
    SELECT 'projections', load_timestamp, (SELECT count(*) FROM employment_projections)
    FROM projection_lines
    UNION
    SELECT 'layoffs', load_timestamp, (SELECT count(*) FROM layoff_events) FROM layoff_lines
), transformed AS (
    SELECT 'institutions' AS feed, load_date::TIMESTAMP AS load_time FROM institution_pages_extract
    UNION ALL SELECT 'projections', load_timestamp FROM projection_transform
    UNION ALL SELECT 'layoffs', load_timestamp FROM layoff_transform
), inserted AS (
    SELECT 'institutions' AS feed, min(load_date)::TIMESTAMP AS load_time
    FROM institution_pages_extract ANTI JOIN institutions USING (institution_id)
    WHERE institution_id IS NOT NULL GROUP BY institution_id
    UNION ALL
    SELECT 'projections', min(load_timestamp)
    FROM projection_transform ANTI JOIN employment_projections USING (occupation_code, job_title)
    WHERE occupation_code IS NOT NULL AND job_title IS NOT NULL GROUP BY occupation_code, job_title
    UNION ALL
    SELECT 'projections', load_timestamp FROM projection_transform
    WHERE occupation_code IS NULL OR job_title IS NULL
    UNION ALL
    SELECT 'layoffs', min(load_timestamp)
    FROM layoff_transform ANTI JOIN layoff_events USING (company, effective_date, state)
    GROUP BY company, effective_date, state,
        CASE WHEN company IS NULL OR effective_date IS NULL OR state IS NULL THEN load_timestamp END
)
SELECT feed, load_time,
       (SELECT count(*) FROM transformed t WHERE t.feed = l.feed AND t.load_time = l.load_time)
           AS records_transformed,
       (SELECT count(*) FROM inserted i WHERE i.feed = l.feed AND i.load_time = l.load_time)
           AS rows_inserted,
       (SELECT count(*) FROM inserted i WHERE i.feed = l.feed AND i.load_time <= l.load_time)
           + stored AS final_row_count
FROM loads l
