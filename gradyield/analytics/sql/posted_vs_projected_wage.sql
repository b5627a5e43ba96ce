-- uses: latest_postings, occupation_current
WITH matches AS (
    SELECT DISTINCT occupation_code, job_id, salary_avg
    FROM latest_postings j JOIN employment_projections p ON lower(j.job_title) = lower(p.job_title)
)
SELECT occupation_code, occupation_title, count(*) AS postings,
       avg(salary_avg) AS avg_posted_salary, median_wage,
       CASE WHEN median_wage > 0 THEN avg(salary_avg) / median_wage END AS wage_ratio
FROM matches JOIN occupation_current USING (occupation_code)
GROUP BY occupation_code, occupation_title, median_wage
