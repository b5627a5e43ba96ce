-- uses: stg_institution
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY value_index DESC, institution_id))::INT
           AS state_rank,
       institution_id, institution_name, value_index, roi_in_state, debt_to_earnings_ratio
FROM stg_institution WHERE state IS NOT NULL AND value_index IS NOT NULL QUALIFY state_rank <= 10
