-- uses: latest_postings
SELECT job_id, category, salary_avg, q1_salary, q3_salary,
       CASE WHEN salary_avg < q1_salary - 1.5 * (q3_salary - q1_salary) THEN 'low'
            WHEN salary_avg > q3_salary + 1.5 * (q3_salary - q1_salary) THEN 'high' END AS side
FROM latest_postings
JOIN (SELECT category, quantile_cont(salary_avg, 0.25) AS q1_salary,
             quantile_cont(salary_avg, 0.75) AS q3_salary
      FROM latest_postings GROUP BY category) USING (category)
WHERE side IS NOT NULL
