SELECT state, city, industry, number_of_workers, effective_date,
       coalesce(occupation_group, 'Other / Unmapped') AS occupation_group
FROM layoff_events LEFT JOIN lookup_industries USING (industry)
