-- Volume and revenue by month and service.
-- uses: dated_shipments
SELECT year, month_num, monthname(order_month) AS month_name, service_type, count(*) AS shipments,
       sum(tarif_total) AS revenue, avg(tarif_total) AS avg_tariff
FROM dated_shipments
GROUP BY ALL
