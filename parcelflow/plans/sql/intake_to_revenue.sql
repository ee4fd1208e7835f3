-- Revenue by month and service once the requests are booked.
-- uses: dated_shipments, priced_shipments
SELECT year(created_at)::INT AS year, month(created_at)::INT AS month_num, service_type, count(*) AS shipments,
       count(request_id) AS new_shipments, sum(tarif_total) AS revenue,
       sum(if(request_id IS NULL, 0, tarif_total)) AS new_revenue
FROM (
    SELECT request_id, created_at, service_type, tarif_total FROM priced_shipments WHERE request_id IS NOT NULL
    UNION ALL SELECT NULL, created_at, service_type, tarif_total FROM dated_shipments
)
GROUP BY ALL
