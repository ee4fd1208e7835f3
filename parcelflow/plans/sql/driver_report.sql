-- Courier figures by month and origin province.
-- uses: dated_shipments
SELECT year, month_num, origin_province, count(*) AS shipments, avg(driver_earnings) AS avg_earnings,
       avg(driver_rating) AS avg_rating, count(DISTINCT courier_id) AS active_couriers
FROM dated_shipments
WHERE courier_id <> 'N/A'
GROUP BY ALL
