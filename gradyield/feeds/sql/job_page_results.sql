-- Each distinct job page with the array of its records; empty if the body holds none.
SELECT * EXCLUDE (body, document),
       coalesce(status < 400, false) AS answered,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document, '$.results') = 'ARRAY'
                THEN json_extract(document, '$.results[*]')
            ELSE [] END AS results
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM job_pages)
