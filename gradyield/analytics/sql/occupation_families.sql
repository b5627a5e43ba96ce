WITH RECURSIVE links AS (
    SELECT DISTINCT a.occupation_code, b.occupation_code AS other
    FROM employment_projections a JOIN employment_projections b USING (job_title)
    WHERE b.occupation_code IS NOT NULL
), reached AS (
    SELECT DISTINCT occupation_code, occupation_code AS other
    FROM employment_projections WHERE occupation_code IS NOT NULL
    UNION
    SELECT r.occupation_code, l.other FROM reached r JOIN links l ON l.occupation_code = r.other
)
SELECT occupation_code, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
