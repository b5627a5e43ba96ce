-- uses: institution_snapshot, state_names
SELECT as_of, coalesce(spelled_out, state) AS state, count(*) AS institution_count,
       avg(earnings_10yrs - tuition_in_state) FILTER (tuition_in_state > 0) AS avg_roi_in_state,
       avg(earnings_10yrs - avg_net_price) AS avg_value_index
FROM (SELECT DISTINCT (load_date + 1)::TIMESTAMP AS as_of FROM institution_pages)
JOIN institution_snapshot ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
LEFT JOIN state_names ON code = state
GROUP BY 1, 2
