-- uses: latest_postings, state_names, stg_institution
WITH placed AS (
    SELECT p.* REPLACE (coalesce(s.name, p.state) AS state)
    FROM latest_postings p LEFT JOIN state_names s (code, name) ON p.state = s.code
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), centres AS (
    SELECT city, state, median(latitude) AS north, median(longitude) AS east
    FROM placed GROUP BY city, state
), markets AS (
    SELECT c.city, c.state, north, east, count(p.job_id) AS nearby_postings,
           count(DISTINCT company) AS nearby_employers, avg(salary_avg) AS avg_nearby_salary
    FROM centres c
    LEFT JOIN placed p ON 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - north) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(north)) * sin(radians(longitude - east) / 2) ** 2
    ))) <= 50
    GROUP BY ALL
)
SELECT institution_id, north AS latitude, east AS longitude, nearby_postings, nearby_employers,
       avg_nearby_salary
FROM stg_institution LEFT JOIN markets USING (city, state)
