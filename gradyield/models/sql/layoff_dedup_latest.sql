SELECT *, count(*) OVER (PARTITION BY company, effective_date, state) AS copies
FROM layoff_events
QUALIFY row_number() OVER (
    PARTITION BY company, effective_date, state
    ORDER BY load_timestamp DESC, number_of_workers DESC, city DESC, warn_received_date DESC,
             closure_layoff DESC, layoffduration DESC, region DESC, county DESC, industry DESC) = 1
