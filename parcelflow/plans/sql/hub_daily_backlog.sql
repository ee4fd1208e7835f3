-- The stays that start on, end on and outlast each hub's days with a change.
-- uses: hub_stays
WITH days(location_code, stock_date) AS (
    SELECT location_code, started_at::DATE FROM hub_stays
    UNION SELECT location_code, ended_at::DATE FROM hub_stays WHERE ended_at IS NOT NULL
)
SELECT location_code, stock_date, count(*) FILTER (started_at::DATE = stock_date) AS arrivals,
       count(*) FILTER (ended_at::DATE = stock_date) AS departures,
       count(*) FILTER (started_at::DATE <= stock_date AND coalesce(ended_at::DATE > stock_date, true)) AS backlog
FROM days JOIN hub_stays USING (location_code)
GROUP BY ALL
