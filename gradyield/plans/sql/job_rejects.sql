-- uses: screened_job_records
SELECT record_id, load_date,
       split_part(finding, ' ', 1) AS column_name, split_part(finding, ' ', 2) AS rule
FROM (SELECT *, unnest(broken) AS finding FROM screened_job_records WHERE origin = 'extraction')
