-- uses: occupation_current
WITH grouped AS (
    SELECT DISTINCT occupation_code, employment_2024, employment_2034,
           coalesce(occupation_group, 'Other / Unmapped') AS occupation_group
    FROM occupation_current LEFT JOIN lookup_occupations USING (occupation_title)
    WHERE employment_2024 > 0 AND employment_2034 > 0
)
SELECT occupation_group, y::INT AS forecast_year, count(*) AS occupations,
       sum(employment_2024 * (employment_2034 / employment_2024) ^ ((y - 2024) / 10)) AS employment
FROM (SELECT *, unnest(generate_series(2024, 2034)) AS y FROM grouped)
GROUP BY ALL
