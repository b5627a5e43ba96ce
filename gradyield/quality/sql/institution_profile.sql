WITH measured AS (
    SELECT count(*) AS record_count, count(*) - count(institution_id) AS null_id,
           count(*) - count(institution_name) AS null_name, count(*) - count(state) AS null_state,
           min(tuition) AS min_tuition, max(tuition) AS max_tuition, avg(tuition) AS avg_tuition,
           min(earned) AS min_earnings, max(earned) AS max_earnings, avg(earned) AS avg_earnings,
           min(debt) AS min_debt, max(debt) AS max_debt, avg(debt) AS avg_debt
    FROM (SELECT *, tuition_in_state AS tuition, earnings_10yrs AS earned, median_debt AS debt
          FROM institutions)
)
SELECT coalesce(COLUMNS(*), 0) FROM measured
