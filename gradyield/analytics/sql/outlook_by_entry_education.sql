-- uses: occupation_current
SELECT entry_education, count(*) AS occupations, sum(o.employment_2024) AS employment_2024,
       sum(o.employment_2034) AS employment_2034, sum(annual_openings) AS annual_openings,
       sum(o.employment_2034) / sum(o.employment_2024) AS growth_factor,
       sum(median_wage * o.employment_2024)
           / sum(o.employment_2024) FILTER (median_wage IS NOT NULL) AS weighted_wage
FROM occupation_current o WHERE o.employment_2024 > 0 AND o.employment_2034 IS NOT NULL
GROUP BY entry_education
