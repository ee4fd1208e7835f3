-- Each courier's monthly statement.
-- uses: dated_shipments
SELECT courier_id, order_month, zone, count(*) AS shipments, count(actual_duration_hours) AS delivered,
       sum(driver_earnings) AS earnings, avg(actual_duration_hours) AS avg_duration_hours,
       rank() OVER (PARTITION BY zone, order_month ORDER BY count(*) DESC)::INT AS zone_rank
FROM dated_shipments JOIN couriers ON id = courier_id
WHERE courier_id <> 'N/A'
GROUP BY courier_id, order_month, zone
