SELECT count(*) AS total_records, count(DISTINCT state) AS unique_states,
       count(DISTINCT company) AS unique_companies, count(DISTINCT industry) AS unique_industries,
       sum(number_of_workers)::BIGINT AS total_workers_affected,
       min(effective_date) AS earliest_date, max(effective_date) AS latest_date
FROM layoff_events
