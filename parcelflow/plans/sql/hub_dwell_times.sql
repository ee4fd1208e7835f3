-- Lengths of stays by hub and month.
-- uses: hub_stays
SELECT location_code, date_trunc('month', started_at)::DATE AS start_month, count(*) AS stays,
       count(*) - count(ended_at) AS open_stays, avg(hours) AS avg_hours, median(hours) AS median_hours,
       max(hours) AS max_hours
FROM hub_stays
GROUP BY ALL
