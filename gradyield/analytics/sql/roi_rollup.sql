-- uses: stg_institution
SELECT CASE grouping(state, ownership) WHEN 0 THEN 'state_ownership' WHEN 1 THEN 'state'
            ELSE 'total' END AS grain,
       state, ownership, count(*) AS institution_count, avg(roi_in_state) AS avg_roi_in_state,
       avg(debt_to_earnings_ratio) AS avg_debt_to_earnings,
       sum(value_index * student_size) FILTER (student_size > 0)
           / sum(student_size) FILTER (student_size > 0 AND value_index IS NOT NULL)
           AS weighted_value_index
FROM stg_institution GROUP BY ROLLUP (state, ownership)
