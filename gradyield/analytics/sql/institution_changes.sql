-- uses: institution_snapshot
WITH cells AS (
    SELECT * FROM institution_snapshot UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        tuition_in_state, tuition_out_of_state, avg_net_price, earnings_10yrs, earnings_6yrs,
        median_debt, completion_rate))
)
SELECT n.institution_id, n.valid_from AS changed_at, n.column_name,
       o.amount AS old_value, n.amount AS new_value
FROM cells n JOIN cells o
  ON o.institution_id = n.institution_id AND o.valid_to = n.valid_from
 AND o.column_name = n.column_name
WHERE o.amount IS DISTINCT FROM n.amount
