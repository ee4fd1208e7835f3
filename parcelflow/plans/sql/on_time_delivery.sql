-- Kept promises by month and service.
-- uses: dated_shipments, promised_times
WITH judged AS (
    SELECT order_month, service_type,
           to_days(try_cast(regexp_extract(s.eta, '^(?:\d{1,2}-)?(\d{1,2}) Hari$', 1) AS INT)) AS labelled,
           coalesce(created_at + labelled, promised_at) AS deadline,
           (epoch_us(created_at) + round(actual_duration_hours * 3.6e9)::BIGINT - epoch_us(deadline)) / 3.6e9 AS late
    FROM dated_shipments s JOIN promised_times USING (awb)
    WHERE actual_duration_hours IS NOT NULL AND s.eta <> ''
)
SELECT order_month, service_type, count(*) AS delivered, count(*) FILTER (late <= 0) AS on_time,
       100 * on_time / delivered AS on_time_rate, avg(late) FILTER (late > 0) AS avg_hours_late
FROM judged
GROUP BY order_month, service_type
