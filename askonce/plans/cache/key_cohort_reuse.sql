WITH weeks AS (
    SELECT cache_key, date_trunc('week', produced_at)::DATE AS week,
           date_trunc('week', min(produced_at) OVER (PARTITION BY cache_key))::DATE AS cohort_week
    FROM keyed
),
sizes AS (SELECT cohort_week, count(DISTINCT cache_key) AS size FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS age_weeks,
       count(DISTINCT cache_key) AS active_keys, count(*) AS postings, active_keys / size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, size
