-- uses: stg_institution
SELECT institution_id, school_type, ownership, roi_in_state, count(*) OVER alike AS peers,
       median(roi_in_state) OVER alike AS peer_median,
       percent_rank() OVER (alike ORDER BY roi_in_state) AS roi_percentile
FROM stg_institution WHERE roi_in_state IS NOT NULL
WINDOW alike AS (PARTITION BY school_type, ownership)
