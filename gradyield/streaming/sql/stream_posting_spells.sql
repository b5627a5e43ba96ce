WITH gaps AS (
    SELECT *, load_date - lag(load_date) OVER (PARTITION BY job_id ORDER BY load_date) AS gap
    FROM job_listings
), started AS (
    SELECT *, max(load_date) FILTER (gap IS NULL OR gap > 3)
              OVER (PARTITION BY job_id ORDER BY load_date) AS spell_start
    FROM gaps
)
SELECT job_id, spell_start, max(load_date) AS spell_end, count(*) AS sightings,
       max(salary_avg) AS max_salary
FROM started GROUP BY ALL
