-- Each distinct institution page with the array of its records; null if the page is skipped.
SELECT * EXCLUDE (body, document),
       CASE WHEN status = 200 AND json_type(document) = 'OBJECT'
            THEN json_extract(document, '$.results[*]') END AS results
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
      FROM institution_pages)
