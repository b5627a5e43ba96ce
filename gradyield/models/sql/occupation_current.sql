-- uses: projection_figures
SELECT occupation_code, min(occupation_title) AS occupation_title,
       min(typical_entry_level_education) AS entry_education,
       count(DISTINCT job_title) AS job_titles,
       max(employment_2024)::DOUBLE AS employment_2024,
       max(employment_2034)::DOUBLE AS employment_2034,
       max(occupational_openings_2024_2034_annual_avg)::DOUBLE AS annual_openings,
       max(median_annual_wage_2024)::DOUBLE AS median_wage
FROM (SELECT * FROM projection_figures WHERE occupation_code IS NOT NULL
      QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY occupation_code))
GROUP BY occupation_code
