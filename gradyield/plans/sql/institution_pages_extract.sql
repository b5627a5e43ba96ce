-- uses: institution_page_results
WITH records AS (
    SELECT * EXCLUDE (results), unnest(results) AS r, unnest(range(len(results)))::INT AS position
    FROM institution_page_results p
    WHERE NOT EXISTS (
        SELECT 1 FROM institution_page_results e
        WHERE e.crawl_id = p.crawl_id AND e.page < p.page AND len(e.results) = 0)
)
SELECT crawl_id, page, position, load_date,
       TRY_CAST(r ->> '/id' AS BIGINT) AS institution_id,
       r ->> '/school.name' AS institution_name,
       r ->> '/school.state' AS state,
       r ->> '/school.city' AS city,
       r ->> '/school.zip' AS zip_code,
       TRY_CAST(r ->> '/school.region_id' AS BIGINT) AS region_id,
       r ->> '/school.school_url' AS website,
       TRY_CAST(r ->> '/school.degrees_awarded.predominant' AS BIGINT) AS school_type,
       TRY_CAST(r ->> '/school.ownership' AS BIGINT) AS ownership,
       TRY_CAST(r ->> '/latest.student.size' AS BIGINT) AS student_size,
       TRY_CAST(r ->> '/latest.admissions.admission_rate.overall' AS DOUBLE) AS admission_rate,
       TRY_CAST(r ->> '/latest.cost.tuition.in_state' AS DOUBLE) AS tuition_in_state,
       TRY_CAST(r ->> '/latest.cost.tuition.out_of_state' AS DOUBLE) AS tuition_out_of_state,
       TRY_CAST(r ->> '/latest.cost.avg_net_price.overall' AS DOUBLE) AS avg_net_price,
       TRY_CAST(r ->> '/latest.cost.avg_net_price.consumer.overall_median' AS DOUBLE)
           AS federal_grants,
       TRY_CAST(r ->> '/latest.cost.avg_net_price.consumer.median_by_pred_degree' AS DOUBLE)
           AS loans_amount,
       TRY_CAST(r ->> '/latest.earnings.10_yrs_after_entry.median' AS DOUBLE) AS earnings_10yrs,
       TRY_CAST(r ->> '/latest.earnings.6_yrs_after_entry.median' AS DOUBLE) AS earnings_6yrs,
       TRY_CAST(r ->> '/latest.aid.median_debt.completers.overall' AS DOUBLE) AS median_debt,
       coalesce(
           TRY_CAST(r ->> '/latest.completion.completion_rate_4yr_150nt' AS DOUBLE),
           TRY_CAST(r ->> '/latest.completion.completion_rate_less_than_4yr_150nt' AS DOUBLE)
       ) AS completion_rate,
       fetched_at AS load_timestamp
FROM records
