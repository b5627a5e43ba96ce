-- uses: skill_demand_index
SELECT * EXCLUDE (median_salary) FROM skill_demand_index
