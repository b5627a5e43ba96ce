-- uses: state_names
SELECT i.* REPLACE (coalesce(spelled_out, state) AS state),
       CASE WHEN tuition_in_state > 0 THEN earnings_10yrs - tuition_in_state END AS roi_in_state,
       CASE WHEN tuition_out_of_state > 0 THEN earnings_10yrs - tuition_out_of_state END
           AS roi_out_of_state,
       CASE WHEN earnings_10yrs > 0 THEN median_debt / earnings_10yrs END AS debt_to_earnings_ratio,
       earnings_10yrs - avg_net_price AS value_index
FROM institutions i LEFT JOIN state_names ON code = state
