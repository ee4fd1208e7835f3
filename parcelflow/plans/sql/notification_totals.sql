-- The dashboard's notification figures.
-- uses: fact_notification
SELECT count(*) AS notification_count, coalesce(100 * avg(success::INT), 0) AS notification_success_rate
FROM fact_notification
