-- uses: projection_transform
WITH winners AS (
    SELECT * EXCLUDE (line_id) FROM projection_transform
    QUALIFY occupation_code IS NULL OR job_title IS NULL OR row_number() OVER (
        PARTITION BY occupation_code, job_title ORDER BY load_timestamp DESC, line_id DESC) = 1
)
SELECT w.* FROM winners w LEFT JOIN employment_projections USING (occupation_code, job_title)
UNION ALL
SELECT * FROM employment_projections ANTI JOIN winners USING (occupation_code, job_title)
