WITH stated AS (
    SELECT *, TRY_CAST(regexp_extract(trim(replace(median_annual_wage_2024, ',', ''), ' '),
                                      '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS wage
    FROM employment_projections WHERE median_annual_wage_2024 NOT IN ('', 'N/A')
)
SELECT count(*) AS total_records, count(DISTINCT occupation_code) AS unique_occupations,
       count(DISTINCT job_title) AS unique_job_titles,
       min(wage) AS min_wage, max(wage) AS max_wage, avg(wage) AS avg_wage
FROM stated
